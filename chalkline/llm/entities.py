"""PII entity types, with their detection patterns and surrogate generators.

An entity's ``value`` is its mention normalized to remove differences in spacing and case.
Surrogates are generated per value and then formatted to match each mention.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.text import is_full_match
from chalkline.llm.lexicon import (
    FAMILY_NAME_SUFFIXES,
    FRENCH_STREET_TYPES,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
    INTRODUCTIONS,
    SENTENCE_STARTERS,
    SPANISH_STREET_TYPES,
    STREET_SUFFIXES,
    STREET_PARTICLES,
    STREET_TYPES,
    TITLES,
)

GIVEN_NAME = "given_name"
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# Cheap prefilter: every identifier or secret comes with at least one of these.
_IDENTIFIER_HINT = "[0-9@:=_-]|AKIA"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_KEY_PREFIX = "AKIA|gh[opsu]_|sk-|xox[bp]-"
_ASSIGNMENT = r"""(?i:token|secret|password|key)["']?\s{0,3}[:=]\s{0,3}["']?"""
_SECRET = rf"(?=[\w+/-]{{16}})(?:(?={_KEY_PREFIX})|(?<={_ASSIGNMENT}))[\w+/-]++"
_OPENER, _GIVEN, _TITLE = (
    "|".join(words).title() for words in (SENTENCE_STARTERS, ALL_GIVEN_NAMES, TITLES)
)
_NAME_WORD = rf"(?!(?:{_OPENER}){_END})(?:\p{{Lu}}\p{{Ll}}++){{1,3}}{_END}"
_AFTER_INTRODUCTION = rf"(?<=\p{{L}} )(?<={_START}(?iu:{'|'.join(INTRODUCTIONS)}) )"
_TITLE_OR_GIVEN_NAME = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})"
    rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}+|(?=(?:{_GIVEN}) {_NAME_WORD}))"
)
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?:{_TITLE_OR_GIVEN_NAME}|{_AFTER_INTRODUCTION})"
    rf"({_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}})"
)

_STREET, _STRASSE, _RUE, _CALLE, _PARTICLE = map(
    "|".join,
    (
        STREET_TYPES,
        STREET_SUFFIXES,
        FRENCH_STREET_TYPES,
        SPANISH_STREET_TYPES,
        STREET_PARTICLES,
    ),
)
_PROPER_NOUN = r"\p{Lu}\p{Ll}++"
_STREET_NAME = rf"(?:(?:{_PARTICLE}) ){{0,2}}(?:[dl]['’])?{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN}){{0,2}}"
_STREET_ADDRESS = "|".join(
    [
        rf"\d{{1,5}}+(?: (?:{_PROPER_NOUN} ){{1,3}}(?:{_STREET})|,? (?iu:{_RUE}) {_STREET_NAME})",
        rf"{_PROPER_NOUN}(?=\.? \d)(?<={_STRASSE})\.? \d{{1,3}}+[a-z]?",
        rf"(?i:{_CALLE}) {_STREET_NAME},? \d{{1,3}}+",
    ]
)
# English street suffixes may be abbreviated, so they are excluded from the normalized value.
_STREET_SUFFIX = rf" (?:{_STREET})\z"
_STREET_WORD = (
    rf"{_START}(?:(?iu:{_RUE}|{_CALLE}|{_PARTICLE}) |[dl]['’])|(?:{_STRASSE})(?=\.? \d)"
)

# Maps each character class to its replacement alphabet. Other letters fall back to Latin.
_LATIN_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öù-ü]": "aeiou",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
_ALL_ALPHABETS = {
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αάεέηήιίοόυύωώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդեզիլկհմնոսվտր",
    r"\p{IsGeorgian}": "აბგდევზთიკლმნორსტუ",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsDevanagari}": "कगचजटतदनपबमयरलवसह",
    r"\p{IsThai}": "กขคงจชดตทนบปพมยรลวสอ",
    r"\p{IsHangul}": "가경기나도미민서선수영우원윤은재정준지진하현호희",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすたちとなのはひまみもやゆよらりるわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスタチトナノハヒマミモヤユヨラリルワ",
    r"\p{IsHan}": "安白本川春大方高光海和花江金林美明平青秋山石水松天田文西小永月中",
    **_LATIN_ALPHABETS,
}
_HEX_ALPHABET = {r"\p{XDigit}": "0123456789abcdef"}


class EntityType(NamedTuple):
    """A PII type. ``draw`` builds a surrogate from a value, a seed and a count of extra letters."""

    pattern: str
    value: Callable[[Column], Column]
    draw: Callable[[Column, Column, int], Column]
    write: Callable[[Column, Column], Column]


def has_mention(text: Column) -> Column:
    """Return whether the text contains an identifier, secret or person name; false for null."""
    has_identifier = text.rlike(_IDENTIFIER_HINT) & text.rlike(
        f"{_START}(?:{_IDENTIFIER}){_END}"
    )
    return F.coalesce(has_identifier | text.rlike(_PERSON), F.lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all mentions in the text.

    A person name is detected by a title, an introductory phrase such as "my name is", or a known
    given name followed by another capitalized word. Each word of that name then counts as a mention
    anywhere in the text.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    words = F.regexp_extract_all(
        F.concat_ws(" ", names, F.upper(names)), F.lit(r"\p{L}+"), 0
    )
    alternatives = F.concat_ws("|", F.lit(_IDENTIFIER), F.array_distinct(words))
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def classify_mention(mention: Column) -> Column:
    """Return the first matching type, defaulting to ``secret``, which is detected by context."""
    matches = [
        F.when(is_full_match(mention, spec.pattern), name)
        for name, spec in ENTITY_TYPES.items()
    ]
    return F.coalesce(*matches, F.lit("secret"))


def dispatch_by_entity_type(
    type_name: Column, expr_fn: Callable[[EntityType], Column]
) -> Column:
    """Evaluate the expression that ``expr_fn`` builds for each row's entity type."""
    return F.coalesce(
        *[
            F.when(type_name == name, expr_fn(spec))
            for name, spec in ENTITY_TYPES.items()
        ]
    )


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to the next in an HMAC-ordered cycle of the same script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _scramble(
    text: Column, seed: Column, alphabets: dict[str, str] = _LATIN_ALPHABETS
) -> Column:
    """Replace letters and digits with pseudorandom ones, preserving position and case."""

    def replace_char(char: Column, position: Column) -> Column:
        lower_char = F.lower(char)
        char_hash = F.xxhash64(seed, position)

        def sample_char(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), F.pmod(char_hash, len(alphabet)) + 1, 1)

        new_char = F.coalesce(
            *[
                F.when(lower_char.rlike(char_class), sample_char(alphabet))
                for char_class, alphabet in alphabets.items()
            ],
            char,
        )
        return F.when(char == lower_char, new_char).otherwise(F.upper(new_char))

    return F.array_join(F.transform(_split_characters(text), replace_char), "")


def _make_affix_preserving_scrambler(
    opening: str = "", ending: str = "", worded: bool = False
) -> Callable:
    """Return a surrogate generator that keeps the ``opening`` prefix and ``ending`` suffix matches.

    A ``worded`` value may use any script and has no fixed length, so its surrogate can be longer.
    """
    pattern = rf"\A((?:{opening})?)(.+?)((?:{ending})?)\z"
    alphabets = _ALL_ALPHABETS if worded else _LATIN_ALPHABETS

    def generate_surrogate(value: Column, seed: Column, extra_length: int) -> Column:
        prefix, body, suffix = (
            F.regexp_extract(value, pattern, group) for group in (1, 2, 3)
        )
        if worded:
            body = F.concat(
                F.repeat(F.regexp_extract(body, r"\A.\p{L}?", 0), extra_length), body
            )
        return F.concat(prefix, _scramble(body, seed, alphabets), suffix)

    return generate_surrogate


def _generate_hex(value: Column, seed: Column, _: int) -> Column:
    return _scramble(value, seed, _HEX_ALPHABET)


def _generate_ipv4_address(value: Column, seed: Column, _: int) -> Column:
    """Generate an IPv4 address outside the multicast and reserved ranges."""
    first_hash, *other_hashes = (
        F.xxhash64(seed, F.lit(position)) for position in range(4)
    )
    return F.concat_ws(
        ".", F.pmod(first_hash, 223) + 1, *[F.pmod(h, 256) for h in other_hashes]
    )


def _generate_street_address(value: Column, seed: Column, _: int) -> Column:
    """Generate a house number with no leading zero and a street name, keeping the street type."""

    def replace_token(token: Column, position: Column) -> Column:
        return F.when(F.length(token) > 1, token).otherwise(
            _scramble(token, F.concat(seed, position))
        )

    tokens = F.regexp_extract_all(value, F.lit(f"{_STREET_WORD}|."), 0)
    return F.regexp_replace(
        F.array_join(F.transform(tokens, replace_token), ""), r"(?<!\d)0", "1"
    )


def _generate_card_number(value: Column, seed: Column, _: int) -> Column:
    """Generate a card number with the same length and first digit that passes the Luhn check."""
    body = F.concat(F.left(value, F.lit(1)), _scramble(F.substring(value, 3, 99), seed))

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    digits = F.transform(_split_characters(F.reverse(body)), apply_luhn_weight)
    checksum = F.aggregate(digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(body, F.pmod(-checksum, 10))


def _generate_iban(value: Column, seed: Column, _: int) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""
    country = F.left(value, F.lit(2))
    body = _scramble(F.substring(value, 5, 99), seed)

    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        _split_characters(F.concat(body, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad(98 - remainder, 2, "0"), body)


def _normalize_identifier(mention: Column) -> Column:
    """Keep only digits and uppercase letters, dropping any phone country code."""
    return F.regexp_replace(mention, r"\A\+(?:[17]|\d\d)|[^0-9A-Z]", "")


def _match_format(new: Column, mention: Column) -> Column:
    """Substitute ``new`` for the mention's alphanumerics, right-aligned to keep a country code."""

    def replace_char(char: Column, position: Column) -> Column:
        remaining = F.length(
            F.regexp_replace(F.substring(mention, position + 1, 99), "[^0-9A-Z]", "")
        )
        should_replace = char.rlike("[0-9A-Z]") & (remaining <= F.length(new))
        return F.when(should_replace, F.substring(new, -remaining, 1)).otherwise(char)

    return F.array_join(F.transform(_split_characters(mention), replace_char), "")


def _match_case(new: Column, mention: Column) -> Column:
    return (
        F.when(mention == F.lower(mention), new)
        .when(mention == F.upper(mention), F.upper(new))
        .when(mention.rlike(r"\A\p{Lu}"), F.initcap(new))
        .otherwise(new)
    )


def _identity(text: Column, *_: object) -> Column:
    return text


ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        F.lower,
        _make_affix_preserving_scrambler(ending=r"\.\p{L}+", worded=True),
        _match_case,
    ),
    "phone": EntityType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\(?\d\)?){7,13}\d",
        _normalize_identifier,
        _make_affix_preserving_scrambler(),
        _match_format,
    ),
    "card": EntityType(
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        _normalize_identifier,
        _generate_card_number,
        _match_format,
    ),
    "social_security": EntityType(
        r"\d{3}-\d\d-\d{4}",
        _normalize_identifier,
        _make_affix_preserving_scrambler(),
        _match_format,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _normalize_identifier,
        _generate_iban,
        _match_format,
    ),
    "ipv4": EntityType(
        rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _identity,
        _generate_ipv4_address,
        _identity,
    ),
    "ipv6": EntityType(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:(?:{_HEXTET}:){{2,6}}|(?i:fe80):)(?::{_HEXTET}){{1,5}}",
        F.lower,
        _generate_hex,
        _match_case,
    ),
    "mac_address": EntityType(
        r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}", F.lower, _generate_hex, _match_case
    ),
    "street_address": EntityType(
        _STREET_ADDRESS,
        lambda mention: F.regexp_replace(mention, _STREET_SUFFIX, ""),
        _generate_street_address,
        lambda new, mention: F.concat(
            new, F.regexp_extract(mention, _STREET_SUFFIX, 0)
        ),
    ),
}
_IDENTIFIER = "|".join([*(spec.pattern for spec in ENTITY_TYPES.values()), _SECRET])

# These types are detected by context; their patterns are only used to classify the mentions.
ENTITY_TYPES |= {
    "hex_secret": EntityType(r"\p{XDigit}{16,}", F.lower, _generate_hex, _match_case),
    GIVEN_NAME: EntityType(
        f"(?iu:{'|'.join(ALL_GIVEN_NAMES)})", F.lower, _identity, _match_case
    ),
    "family_name": EntityType(
        r"\p{Lu}++|(?:\p{Lu}\p{Ll}++){1,3}",
        F.lower,
        _make_affix_preserving_scrambler(
            ending="|".join(FAMILY_NAME_SUFFIXES + GIVEN_NAME_SUFFIXES), worded=True
        ),
        _match_case,
    ),
    "secret": EntityType(
        _SECRET,
        _identity,
        _make_affix_preserving_scrambler(opening=_KEY_PREFIX),
        _identity,
    ),
}
