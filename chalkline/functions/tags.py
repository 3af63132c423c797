"""Predicates for filtering by tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ";"

Tags = str | Sequence[str]


def has_tags(tags: Column, required: Tags, excluded: Tags = ()) -> Column:
    """Return whether an array contains all required tags and none of the excluded tags.

    Tags are passed as a list or a ``;``-delimited string and must match exactly. Null elements are
    ignored, and a null or empty array never matches.
    """

    def contains_tag(tag: str) -> Column:
        return F.array_contains(tags, tag).eqNullSafe(True)

    condition = tags.isNotNull() & (F.size(tags) > 0)
    for tag in _as_list(required):
        condition &= contains_tag(tag)
    for tag in _as_list(excluded):
        condition &= ~contains_tag(tag)
    return condition


def _as_list(tags: Tags) -> list[str]:
    return [
        tag
        for tag in (tags.split(TAG_SEPARATOR) if isinstance(tags, str) else tags)
        if tag
    ]
