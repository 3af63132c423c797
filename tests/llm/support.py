"""Helpers for building small document tables. All texts, names and identifiers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support.rows import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly wh sh".split(),
    "de": "sch ein ung keit ü ö ä ch pf tz ver zu ß".split(),
    "ru": "на ко ст ов ие пр ть ло ра ны ж щ".split(),
}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


# Null and empty texts, a very long text, duplicate rows, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, ""),
    (9003, " \t\n\v\f\r "),
    (9004, generate_text("long", 150_000)),
    (9005, generate_text("twice", 80)),
    (9005, generate_text("twice", 80)),
    (9005, generate_text("same id", 80)),
    (None, generate_text("no id", 80), "en", None),
    (None, None, None, None),
    (9006, "x" * 50_000),
    (
        9007,
        "İSTANBUL Σ\u00a0ß e\u0301 \u0301 😀 漢字 \x00 \x1c 12345 it's <|endoftext|>",
    ),
]


def filled(row):
    """Build a full document row from an ID, a text, and an optional language and source."""
    doc_id, text, lang, source = (*row, *("en", "web")[len(row) - 2 :])
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, map(filled, rows))


def add_conflicting_columns(df, *names):
    """Add columns that collide with output or temporary columns, plus one with a dotted name."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})


def find_python_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]
