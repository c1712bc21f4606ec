"""Scalar column expressions: ids, days, repeatable hashing, labels and flags.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class-1 probability cut-offs for the positive and negative classifiers.
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25

# Salts of the repeatable hashes, one per use so the draws are independent.
SAMPLE_SALT = "sample:"
FOLD_SALT = "fold:"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_prefix(c: str | Column, n: int = 3) -> Column:
    """Drop the first ``n`` characters, whatever they are (``t3_abc`` -> ``abc``).

    Strings of ``n`` characters or fewer give ``''``; NULL stays NULL.
    """
    return F.substr(_col(c), F.lit(n + 1))


def epoch_to_date(c: str | Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of an instant given as epoch seconds."""
    seconds = _col(c)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    wall_utc = F.timestamp_add("SECOND", seconds,
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc))


def unit_hash(c: str | Column, salt: str | Column) -> Column:
    """A repeatable draw in [0, 1) from a key.

    The first 8 hex digits of ``md5(salt || key)`` read as an unsigned 32-bit
    integer, over 2^32. It depends only on the key, never on row order or
    partitioning, so every version and copy of a key lands on the same side.
    """
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    digits = F.substring(F.md5(F.concat(salt_col, _col(c))), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(4294967296.0)


def label_indicator(c: str | Column, code: str) -> Column:
    """1 when the raw label is exactly ``code`` ('1' or '-1'), else 0; no trimming."""
    return F.coalesce((_col(c) == F.lit(code)).cast("int"), F.lit(0))


def exceeds(c: str | Column, threshold: float) -> Column:
    """1 when a probability is strictly above ``threshold``, else 0."""
    return F.coalesce((_col(c) > F.lit(threshold)).cast("int"), F.lit(0))


def class_one_probability(c: str | Column) -> Column:
    """Element 1 of an MLlib probability vector (the positive class)."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(_col(c)).getItem(1)


def scale_intensity(c: str | Column, vmin: float, vmax: float) -> Column:
    """``1 - sqrt((x - vmin) / (vmax - vmin))``; unclamped above ``vmax``, NULL below ``vmin``."""
    x = _col(c)
    return F.when(x >= F.lit(vmin),
                  F.lit(1.0) - F.sqrt((x - F.lit(vmin)) / F.lit(vmax - vmin)))
