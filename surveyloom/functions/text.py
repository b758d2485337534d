"""Column expressions for questionnaire text.

Answers arrive with padded copies (``'Yes '``) and empty strings. Labels are
compared after removing trailing spaces; case is kept; ``''`` and NULL both
mean "no answer".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c: str | Column) -> Column:
    """The answer text without trailing spaces."""
    return F.rtrim(_col(c))


def present(c: str | Column) -> Column:
    """True when the answer is neither NULL nor empty after trimming."""
    x = label(c)
    return x.isNotNull() & (x != "")


def present_label(c: str | Column) -> Column:
    """The trimmed answer, or NULL when there is no answer."""
    return F.nullif(label(c), F.lit(""))


def equals(c: str | Column, value: str) -> Column:
    """Trimmed answer equals ``value`` (case-sensitive); NULL stays NULL."""
    return label(c) == F.lit(value)


def whole_number_text(c: str | Column) -> Column:
    """Numeric code printed as a whole number: 1.0 -> '1'."""
    return _col(c).cast("bigint").cast("string")
