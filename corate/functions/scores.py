"""Score text to integer score.

A score is stored as the text that was received.  It is read the way the
JVM's ``Float.parseFloat`` reads it and then truncated toward zero, so
``"7.9"`` is 7, ``"-1.9"`` is -1 and ``"7.99999999"`` is 8 (it rounds to
8.0 in 32-bit floating point before the truncation).

Everything is a built-in column expression, so the conversion stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted score text: optional white space (any character up to U+0020, as
# the JVM trims), an optional sign, ASCII digits with an optional decimal
# point, an optional exponent, an optional f/F/d/D suffix, optional white
# space.  Group 1 is the number without white space or suffix.
SCORE_PATTERN = (
    r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_value(text: Column | str) -> Column:
    """The integer score of ``text``, or null when it is not a usable number.

    Null covers text that is not a number, NaN, infinities and values whose
    truncation falls outside the 32-bit integer range.
    """
    number = F.regexp_extract(_col(text), SCORE_PATTERN, 1)
    # '' (no match) casts to null; try_cast to int is null for infinities
    # and for values outside the int range, and truncates toward zero.
    return number.try_cast("float").try_cast("int")


def is_valid_score(text: Column | str) -> Column:
    """True when ``text`` converts to an integer score."""
    return score_value(text).isNotNull()


def score_sql(text: str) -> str:
    """DuckDB SQL for :func:`score_value` of the SQL expression ``text``.

    Used by the reference SQL of the jobs; DuckDB rounds when casting a
    float to an integer, so it truncates first.
    """
    number = f"TRY_CAST(NULLIF(regexp_extract({text}, '{SCORE_PATTERN}', 1), '') AS FLOAT)"
    return (
        f"(CASE WHEN isfinite({number}) AND trunc({number})::DOUBLE BETWEEN -2147483648.0 AND 2147483647.0 "
        f"THEN CAST(trunc({number}) AS INTEGER) END)"
    )
