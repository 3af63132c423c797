"""Pure-Python reference parsers used to verify the file ingestion jobs."""

import csv
import io
import re
import struct
import zipfile
from datetime import date, datetime
from xml.etree import ElementTree

from tests.support.files import RELATIONSHIPS_NS


def lower(text):
    return text.lower() if text else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text or "") and abs(int(text)) < 2**63
        else None
    )


def number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


def code(text):
    return (
        int(text.split(".")[0])
        if re.fullmatch(r"[0-9]{1,18}(\.0)?", text or "")
        else None
    )


def parse_hire_date(text):
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%b %d, %Y"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def parse_csv_file(content):
    """Parse CSV content into a (status, header, records) tuple."""
    # Append a sentinel line, which parses as a separate record only if all quotes are closed.
    text = (content or "").removeprefix("\ufeff") + "\nend"
    *rows, last_row = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if last_row != ["end"] or any(len(row) > len(rows[0]) for row in rows):
        return "malformed", None, None
    return ("ok", rows[0], rows[1:]) if rows else ("no_content", None, None)


def parse_csv_records(downloads, source):
    """Yield (download, position, non-empty fields by header) per record in a source's valid files."""
    for download in sorted(downloads, key=lambda download: download["file_id"]):
        status, header, rows = parse_csv_file(download["content"])
        if download["source"] == source and status == "ok":
            for position, row in enumerate(rows):
                yield download, position, {
                    h.lower(): v for h, v in zip(header, row) if v
                }


def parse_dbase_records(content):
    """Return (position, value, count) per non-deleted histogram record, or ``None`` if unreadable."""
    if not content or len(content) < 32 or content[0] != 3:
        return None
    n_records, header_size, record_size = struct.unpack_from("<IHH", content, 4)
    if len(content) < header_size + n_records * record_size:
        return None
    field_slices, field_offset, header_pos = {}, 1, 32
    while content[header_pos] != 0x0D:
        name = content[header_pos : header_pos + 11].split(b"\0")[0].decode().lower()
        width = content[header_pos + 16]
        field_slices[name] = slice(field_offset, field_offset + width)
        field_offset = field_offset + width
        header_pos = header_pos + 32
    if not {"value", "count"} <= field_slices.keys():
        return None

    def parse_numeric(raw):
        return float(raw) if re.fullmatch(rb" *[-+.0-9eE]+ *", raw) else None

    raw_records = [
        content[header_size + n * record_size :][:record_size] for n in range(n_records)
    ]
    return [
        (
            position,
            parse_numeric(record[field_slices["value"]]),
            parse_numeric(record[field_slices["count"]]),
        )
        for position, record in enumerate(raw_records)
        if record[:1] != b"*"
    ]


def parse_sheet_cells(content):
    """Return the first sheet as {row number: {column index: value}}, or ``None`` if unreadable."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def read_part(name):
        return ElementTree.fromstring(package.read(name))

    relationship_id = (
        read_part("xl/workbook.xml")
        .find(".//{*}sheet")
        .get(f"{{{RELATIONSHIPS_NS}}}id")
    )
    sheet_path = (
        read_part("xl/_rels/workbook.xml.rels")
        .find(f"*[@Id='{relationship_id}']")
        .get("Target")
    )
    has_shared_strings = "xl/sharedStrings.xml" in package.namelist()
    shared_strings = (
        ["".join(s.itertext()) for s in read_part("xl/sharedStrings.xml")]
        if has_shared_strings
        else []
    )
    cells_by_row = {}
    for row_number, row in enumerate(
        read_part("xl/" + sheet_path.removeprefix("/xl/")).iterfind(".//{*}row"), 1
    ):
        for cell_index, cell in enumerate(row):
            text = "".join(cell.itertext())
            cell_type = cell.get("t")
            value = (
                shared_strings[int(text)]
                if cell_type == "s"
                else text if cell_type or not text else float(text)
            )
            if value != "":
                column_index = (
                    ord(cell.get("r")[0]) - ord("A") if cell.get("r") else cell_index
                )
                cells_by_row.setdefault(int(row.get("r", row_number)), {})[
                    column_index
                ] = value
    return cells_by_row
