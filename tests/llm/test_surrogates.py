"""Test that PII surrogates preserve entity type and format and are consistent across mentions.

All names, numbers and tokens in this module are synthetic.
"""

import ipaddress
import itertools
import re

import pytest
import regex

from chalkline.llm.lexicon import GIVEN_NAMES
from chalkline.llm.surrogates import assign_surrogates, replace_entities
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    find_python_operators,
    add_conflicting_columns,
)
from tests.support.rows import create_df, group_rows, records

SECRET = "made up for the test"
# Maps each PII mention to the regex its surrogate must match.
PII_SURROGATE_PATTERNS = {
    "jo.doe7@mail.example.org": r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org",
    "JO.DOE7@MAIL.EXAMPLE.ORG": r"[A-Z]{2}\.[A-Z]{3}\d@[A-Z.]{12}\.ORG",
    "пётр@пример.рф": r"[а-я]{4}@[а-я]{6}\.рф",
    "+1 (202) 555-0143": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "202.555.0143": r"\d{3}\.\d{3}\.\d{4}",
    "+49 30 5550123": r"\+49 \d\d \d{7}",
    "4000123412341234": r"4\d{15}",
    "4000-1234-1234-1234": r"4\d{3}(-\d{4}){3}",
    "900-12-3456": r"\d{3}-\d\d-\d{4}",
    "GB00 TEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "192.0.2.17": r"[\d.]+",
    "2001:db8:0:0:0:ff00:42:8329": r"[\da-f]{4}:[\da-f]{3}(:[\da-f]+){6}",
    'token = "00ff00ff00ff00ff00ff00ff00ff00ff"': r'token = "[\da-f]{32}"',
    "ghp_madeUp0madeUp0madeUp0": r"ghp_([a-z]{4}[A-Z][a-z]\d){3}",
    "Maria Quillfeather": r"[A-Z][a-z]+ [A-Z][a-z]{11}",
    "Dr. Quillfeather": r"Dr\. [A-Z][a-z]{11}",
    "MARIA": r"[A-Z]+",
    "John Quillfeather": r"[A-Z][a-z]+ [A-Z][a-z]{11}",
    "Ольга Петрова": r"[А-Я][а-я]+ [А-Я][а-я]{3}ова",
    "Νίκος Παπαδάκης": r"\w+ [Α-Ω][α-ω]{6}ης",
}
PII_TEXT = "; ".join(PII_SURROGATE_PATTERNS)
CLEAN_TEXT = "The MIT License, version 2.0.1.7.3 of 2020-11-23: 1,250,000 rows @ 300.1.1.1 for Maria."
LONG_TEXT = generate_text("long", 100_000)


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [
        (1, PII_TEXT),
        (2, CLEAN_TEXT),
        (3, f"{LONG_TEXT} 192.0.2.17"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, "192.0.2.17"),
        (4, "192.0.2.17"),
        (4, "192.0.2.17"),
        (4, "192.0.2.18"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row", "pattern", "new", "kind", "N_Replaced"
    )
    result = replace_entities(docs_df, SECRET)
    assert not find_python_operators(result)
    result = records(result)
    assert len(result) == len(rows)
    return group_rows(result, "doc_id")


@pytest.fixture(scope="module")
def new(rewritten):
    return dict(
        zip(PII_SURROGATE_PATTERNS, rewritten[1][0]["text"].split("; "), strict=True)
    )


@pytest.mark.parametrize("mention", PII_SURROGATE_PATTERNS)
def test_surrogate_differs_from_original_and_preserves_format(new, mention):
    assert new[mention] != mention and re.fullmatch(
        PII_SURROGATE_PATTERNS[mention], new[mention]
    )


def test_mentions_of_same_entity_share_surrogate(new):
    def get_surrogate_digits(mention):
        return re.sub(r"\D", "", new[mention])

    assert new["JO.DOE7@MAIL.EXAMPLE.ORG"].lower() == new["jo.doe7@mail.example.org"]
    assert get_surrogate_digits("+1 (202) 555-0143")[1:] == get_surrogate_digits(
        "202.555.0143"
    )
    assert get_surrogate_digits("4000-1234-1234-1234") == get_surrogate_digits(
        "4000123412341234"
    )
    given_name, family_name = new["Maria Quillfeather"].split()
    assert new["MARIA"] == given_name.upper() and family_name != "Quillfeather"
    assert new["Dr. Quillfeather"].endswith(family_name) and new[
        "John Quillfeather"
    ].endswith(family_name)


def test_given_names_preserve_gender_and_script(new):
    for mention in (
        "Maria Quillfeather",
        "John Quillfeather",
        "Ольга Петрова",
        "Νίκος Παπαδάκης",
    ):
        original, surrogate = (
            name.split()[0].lower() for name in (mention, new[mention])
        )
        assert original != surrogate and any(
            {original, surrogate} <= set(names) for names in GIVEN_NAMES.values()
        )


def test_card_iban_and_ipv4_surrogates_are_valid(new):
    digits = list(map(int, new["4000123412341234"][::-1]))
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = new["GB00 TEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(new["192.0.2.17"]).version == 4


def test_handles_clean_and_edge_case_rows(rewritten, new):
    def get_texts(doc_id):
        return [row["text"] for row in rewritten[doc_id]]

    surrogate_ip = new["192.0.2.17"]
    assert get_texts(2) == [CLEAN_TEXT] and get_texts(3) == [
        f"{LONG_TEXT} {surrogate_ip}"
    ]
    assert all(
        row[1] in get_texts(row[0]) for row in EDGE_CASE_ROWS
    ) and surrogate_ip in get_texts(None)
    assert get_texts(4).count(surrogate_ip) == 2 and "192.0.2.18" not in get_texts(4)
    assert [rewritten[doc_id][0]["n_replaced"] for doc_id in (1, 2, 3, 9001)] == [
        24,
        0,
        1,
        0,
    ]
    for row in itertools.chain(*rewritten.values()):
        assert row["row"] == row["pattern"] == row["new"] == row["kind"] == "mine"


def test_collisions_are_resampled_and_surrogates_depend_on_secret(spark, new):
    # Force collisions: there are fewer available two-letter surrogates than input names.
    names = [consonant + vowel for consonant in "bcdfghjklm" for vowel in "aeiou"]
    rows = [("family_name", name) for name in names] + [("ipv4", "192.0.2.17")]
    assignments = records(
        assign_surrogates(
            create_df(spark, "kind string, value string", rows), "another"
        )
    )
    surrogates = {row["surrogate"] for row in assignments}
    assert len(assignments) == len(surrogates) == len(rows)
    assert not surrogates & {*names, new["192.0.2.17"]}


def replace_pii_in_texts(spark, texts):
    result_df = replace_entities(documents(spark, enumerate(texts)), SECRET)
    return [row["text"] for row in records(result_df.orderBy("doc_id"))]


def test_replaces_addresses_non_latin_pii_and_names_detected_by_context(spark):
    patterns = {
        "at 221 Old Quill Street": r"at [1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{4} Street",
        "at 221 Old Quill St.": r"at [1-9]\d\d \w+ \w+ St\.",
        "in der Quillstraße 12a": r"in der [A-Z][a-z]{4}straße [1-9]\d[a-z]",
        "Zorbstr. 7": r"[A-Z][a-z]{3}str\. [1-9]",
        "au 18, rue de la Quillière": r"au [1-9]\d, rue de la [A-Z][a-z]{8}",
        "4 Avenue d'Orbine": r"[1-9] Avenue d'[A-Z][a-z]{5}",
        "en Calle del Zorbal, 205": r"en Calle del [A-Z][a-z]{5}, [1-9]\d\d",
        "2001:db8::8a2e:7334": r"[\da-f]{4}:[\da-f]{3}::[\da-f]{4}:[\da-f]{4}",
        "FE80::1FF:FE23": r"[\dA-F]{4}::[\dA-F]{3}:[\dA-F]{4}",
        "Sra. Quillinda": r"Sra\. [A-Z][a-z]{7}a",
        "Sr. Quillindo": r"Sr\. [A-Z][a-z]{7}o",
        "je m'appelle Zorbette": r"je m'appelle [A-Z][a-z]{3}ette",
        "02:00:5E:10:AB:CD": r"[\dA-F]{2}(:[\dA-F]{2}){5}",
        "My name is Zorbina. Ask Zorbina!": r"My name is ([A-Z][a-z]{6})\. Ask \1!",
        "my name is Dr. Quillon": r"my name is Dr\. [A-Z][a-z]{6}",
        "Меня зовут Зорбина": r"Меня зовут \p{Cyrillic}{7}",
        "Dr. Զորբյան": r"Dr\. \p{Lu}\p{Armenian}{6}",
        "测试用户@example.org": r"\p{Han}{4}@[a-z]{7}\.org",
        "테스트@example.org": r"\p{Hangul}{3}@[a-z]{7}\.org",
        "ためしテスト@example.org": r"\p{Hiragana}{3}\p{Katakana}{3}@[a-z]{7}\.org",
        "تجربة@example.org": r"\p{Arabic}{5}@[a-z]{7}\.org",
    }
    clean_texts = [
        "Designed by Quillworks",
        "3 Quill Streets",
        "at 10:15:30",
        "my name is not Given",
    ]
    clean_texts += [
        "std::face and add::bed",
        "Der Parkplatz 2021",
        "la calle es larga 12",
        "Platz 3",
    ]
    outputs = dict(
        zip(
            [*patterns, *clean_texts],
            replace_pii_in_texts(spark, [*patterns, *clean_texts]),
            strict=True,
        )
    )
    for text, pattern in patterns.items():
        assert outputs[text] != text and regex.fullmatch(pattern, outputs[text])
    assert outputs["at 221 Old Quill Street"].startswith(
        outputs["at 221 Old Quill St."][:-1]
    )
    assert not any(
        "Quill" in outputs[text] or "Zorb" in outputs[text] for text in patterns
    )
    assert [outputs[text] for text in clean_texts] == clean_texts


def test_empty_input_returns_no_rows(spark):
    assert replace_pii_in_texts(spark, []) == []
