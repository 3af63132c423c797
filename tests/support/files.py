"""Build test files and input directories independently of the library's readers and writers."""

import csv
import io
import struct
import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from chalkline.sources.inputs import SCHEMAS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HISTOGRAM_FIELDS = (("Value", "N", 10), ("Count", "F", 19))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}


def make_input_table(table_name, rows):
    """Convert row tuples to an Arrow table with the input table's declared schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def write_inputs(data_dir, **inputs):
    """Write each named input to a Parquet file in ``data_dir`` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in inputs.items():
        pq.write_table(
            make_input_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_dbase_file(
    rows, fields=HISTOGRAM_FIELDS, deleted=(), end=b"\x1a", padding=b""
):
    """Serialize rows as a dBASE III file. Each field is a (name, type, width) tuple."""
    header_size = 32 * (len(fields) + 1) + 1 + len(padding)
    record_size = 1 + sum(width for _, _, width in fields)
    content = struct.pack(
        "<4BIHH20x", 3, 121, 4, 12, len(rows), header_size, record_size
    )
    for name, field_type, width in fields:
        content += struct.pack("<11sc4xB15x", name.encode(), field_type.encode(), width)
    content += b"\r" + padding
    for row_index, row in enumerate(rows):
        content += b"*" if row_index in deleted else b" "
        for value, (_, field_type, width) in zip(row, fields, strict=True):
            text = (
                str(value).ljust(width)
                if field_type == "C"
                else str(value).rjust(width)
            )
            content += text.encode("latin-1")
    return content + end


def make_workbook_file(rows, shared=True):
    """Serialize rows of text, numbers and ``None`` as XLSX, using shared or inline strings."""
    shared_strings, sheet_xml = [], ""
    for row_number, row in enumerate(rows, 1):
        sheet_xml += f'<row r="{row_number}">'
        for column_index, value in enumerate(row):
            cell_ref = f'r="{chr(ord("A") + column_index)}{row_number}"'
            if isinstance(value, str):
                text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
                if shared:
                    sheet_xml += f'<c {cell_ref} t="s"><v>{len(shared_strings)}</v></c>'
                    shared_strings.append(f"<si>{text_xml}</si>")
                else:
                    sheet_xml += f'<c {cell_ref} t="inlineStr"><is>{text_xml}</is></c>'
            elif value is not None:
                sheet_xml += f"<c {cell_ref}><v>{value}</v></c>"
        sheet_xml += "</row>"
    return make_workbook_package(sheet_xml, "".join(shared_strings))


def make_workbook_package(sheet_data, shared_strings="", properties=""):
    """Package raw XML as an XLSX file whose first sheet is deliberately not ``sheet1.xml``."""
    dummy_sheet_data = '<row r="1"><c r="A1"><v>404</v></c></row>'
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="Staff" sheetId="7" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/staff.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, data in {"sheet1": dummy_sheet_data, "staff": sheet_data}.items():
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
        parts[f"xl/worksheets/{name}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, part in parts.items():
            package.writestr(name, part)
    return buffer.getvalue()


def local(uri):
    """Convert a ``file:`` URI from the library, such as ``out.root``, to a local ``Path``."""
    return Path(uri.removeprefix("file:"))


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream))
