"""Column expressions: label cleaning, replayable hashing and number tests.

All helpers return native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from category labels: space, tab, line feed, carriage return, form feed,
# vertical tab and the no-break space seen in exports.
WHITESPACE = " \t\n\r\f\u000b "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: str | Column) -> Column:
    """Trim white space (including no-break space) and lower-case a label."""
    return F.lower(F.btrim(_col(c), F.lit(WHITESPACE)))


def unit_hash(salt: str | Column, key: str | Column) -> Column:
    """Uniform number in [0, 1) from a salt and a key, identical on every engine.

    u(salt, key) = first 8 hex digits of md5(salt + ':' + key) read as an unsigned integer,
    divided by 2^32. Being a pure function of the key, it replays a sample or a split exactly
    whatever the partitioning, unlike a seeded random generator.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), _col(key).cast("string"))
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_missing_number(c: str | Column) -> Column:
    """True when a number is null or NaN (infinity is not missing)."""
    x = _col(c).cast("double")
    return x.isNull() | F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null; Spark orders NaN above every number otherwise."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)
