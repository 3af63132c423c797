"""Normalize texts to templates: lowercase words with typed slots for numbers, units and names.

"Tom walks 5 km" and "Mary Smith walks twelve miles" both become ``<name> walks <number> <unit>``.
Tokens are classified without context, so a passage has the same template wherever it is quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.lexicon import NUMBER_WORDS, SENTENCE_STARTERS, PRONOUNS, UNITS
from chalkline.runtime import add_columns_with_pushdown_barrier

WORD, NUMBER, UNIT, NAME, PRONOUN = range(5)
# A window with fewer plain words is too generic as a template and must match literally.
MIN_PLAIN_WORDS = 2

# Kana and ideographs are written without spaces, so each character is its own token.
_CJK_RANGE = r"\u3040-\u9fff"
_CAPITALISED = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?iu:{'|'.join(SENTENCE_STARTERS)})(?!\p{{L}}))\p{{L}}++"
)
_TOKEN = "|".join(
    [
        r"[a-z]++(?![^\x00-\x40])",
        r"[0-9]++(?:[.,:/][0-9]++)*+",
        rf"(?=\p{{Lu}}\p{{L}}++\s++\p{{Lu}}){_CAPITALISED}(?:\s++{_CAPITALISED}){{1,2}}",
        rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]++",
        rf"[{_CJK_RANGE}]",
    ]
)


def with_template(df: DataFrame, text: Column, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and per-token arrays ``words``, ``kinds`` and ``shapes``.

    ``shapes`` holds each token's canonical hash. Punctuation and whitespace are ignored. Up to
    three consecutive capitalised words form one name, unless no word in the text starts with a
    lowercase letter, in which case capitalisation carries no information.
    """
    normalized = F.when(text.rlike(r"(?<![\p{L}\p{M}'’])\p{Ll}"), text).otherwise(
        F.lower(text)
    )
    tokens = F.regexp_extract_all(
        F.coalesce(normalized, F.lit("")), F.lit(f"(?=\\S)(?:{_TOKEN})"), 0
    )
    df = df.select(*keep_cols, F.explode(F.array(tokens)).alias("tokens"))
    df = add_columns_with_pushdown_barrier(
        df, words=F.transform("tokens", lambda token: F.lower(token))
    )
    df = add_columns_with_pushdown_barrier(
        df, kinds=F.zip_with("tokens", "words", _token_kind)
    ).drop("tokens")
    return add_columns_with_pushdown_barrier(
        df, shapes=F.zip_with("words", "kinds", _canonical_token_hash)
    )


def with_windows(templates: DataFrame) -> DataFrame:
    """Explode templates into sliding windows of ``width`` tokens, with ``start`` and hash ``key``.

    Drop the token arrays in the very next step so that Spark's code generation fuses both steps
    into one loop that does not copy them.
    """
    start, width = F.col("start"), F.col("width")
    kinds, shapes, words = (
        F.slice(c, start + 1, width) for c in ("kinds", "shapes", "words")
    )
    has_enough_plain_words = (
        F.size(F.array_remove(kinds, WORD)) <= width - MIN_PLAIN_WORDS
    )
    key = F.when(has_enough_plain_words, F.xxhash64(shapes)).otherwise(
        F.xxhash64(words)
    )
    last_start = F.size("kinds") - width
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    return templates.withColumn("start", F.explode(starts)).withColumn("key", key)


def slots() -> Column:
    """Return the ``place``, ``kind`` and ``value`` of each number, unit and name in a template.

    ``value`` is an array of words, since a name may have several. Units are singularized.
    """

    def build_slot(kind: Column, position: Column) -> Column:
        word = F.col("words")[position]
        singular = F.when(kind == UNIT, F.regexp_replace(word, "s$", "")).otherwise(
            word
        )
        value = F.split(singular, r"\s+")
        fields = F.struct(
            position.alias("place"), kind.alias("kind"), value.alias("value")
        )
        return F.when(kind.isin(NUMBER, UNIT, NAME), fields)

    return F.array_compact(F.transform("kinds", build_slot))


def _token_kind(token: Column, word: Column) -> Column:
    is_name = (
        (token != word) & ~word.isin(SENTENCE_STARTERS) & token.rlike(r"\A\p{Lu}\p{Ll}")
    )
    return (
        F.when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when(word.isin(PRONOUNS), PRONOUN)
        .when(is_name, NAME)
        .otherwise(WORD)
    )


def _canonical_token_hash(word: Column, kind: Column) -> Column:
    return F.when(kind == WORD, F.xxhash64(word)).otherwise(kind)
