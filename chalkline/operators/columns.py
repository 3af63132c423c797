"""Operators to rename, select and cast columns. Each operator is a single projection."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from chalkline.errors import SchemaError
from chalkline.functions.guards import parsed_or_raise
from chalkline.functions.numbers import to_exact_bigint
from chalkline.functions.text import named


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` if any of the columns is missing."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise SchemaError(
            f"{description} lacks the columns {missing}; it has {available}"
        )
    return df


def normalize_name(name: str, replacements: Mapping[str, str] | None = None) -> str:
    """Lowercase a name, replace each run of whitespace with ``_``, then apply ``replacements``."""
    name = re.sub(r"\s+", "_", name.lower(), flags=re.ASCII)
    for old, new in (replacements or {}).items():
        name = name.replace(old, new)
    return name


def normalize_names(
    df: DataFrame, replacements: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply :func:`normalize_name` to every column; raise if the resulting names collide."""
    return _rename_columns(
        df, [normalize_name(name, replacements) for name in df.columns]
    )


def prefix_columns(
    df: DataFrame, prefix: str, except_for: Sequence[str] = ()
) -> DataFrame:
    """Prefix the column names so that their source is identifiable after a join."""
    require_columns(df, except_for)
    return _rename_columns(
        df, [name if name in except_for else prefix + name for name in df.columns]
    )


def project_columns(
    df: DataFrame,
    keep: Sequence[str | int] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select columns by name or position, then apply drops and renames. Raise on unknown names."""
    rename = rename or {}
    available = df.columns
    selected = (
        available
        if keep is None
        else [available[c] if isinstance(c, int) else c for c in keep]
    )
    require_columns(df, [*selected, *drop, *rename])
    selected = [name for name in selected if name not in drop]
    return _rename_columns(
        df.select(*map(named, selected)), [rename.get(name, name) for name in selected]
    )


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    names = require_columns(df, [first, last]).columns
    return names[names.index(first) : names.index(last) + 1]


def tag_source(df: DataFrame, column: str, label: str) -> DataFrame:
    """Add a literal column that identifies the source of the rows."""
    return _rename_columns(df.select("*", F.lit(label)), [*df.columns, column])


def lowercase_strings(df: DataFrame, except_for: Sequence[str] = ()) -> DataFrame:
    """Lowercase the values of every string column. Whitespace is not trimmed."""
    names = [
        name for name in _column_names_of_type(df, StringType) if name not in except_for
    ]
    return df.withColumns({name: F.lower(named(name)) for name in names})


def cast_nullable_int(df: DataFrame, *names: str) -> DataFrame:
    """Cast columns to ``bigint``. Null and NaN become null; other non-integers fail the query."""

    def cast(name: str) -> Column:
        raw = _nan_as_null(df, name)
        return parsed_or_raise(raw, to_exact_bigint(raw), f"a whole number in {name}")

    return require_columns(df, names).withColumns({name: cast(name) for name in names})


def cast_required_int(df: DataFrame, *names: str) -> DataFrame:
    """Cast columns to ``bigint``, truncating fractions. Nulls and non-numbers fail the query."""

    def cast(name: str) -> Column:
        truncated = named(name).try_cast("decimal(38,18)").try_cast("bigint")
        return F.coalesce(
            truncated, F.raise_error(f"expected a number in every row of {name}")
        )

    return require_columns(df, names).withColumns({name: cast(name) for name in names})


def _nan_as_null(df: DataFrame, name: str) -> Column:
    if name in _column_names_of_type(df, FloatType, DoubleType):
        return F.when(~F.isnan(named(name)), named(name))
    return named(name)


def _column_names_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(
            f"several of the columns {df.columns} would be named {duplicates}"
        )
    return df.toDF(*names)
