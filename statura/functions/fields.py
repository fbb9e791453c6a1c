"""Strict parsing of comma-separated text lines.

A raw line is meant to be ``id,gender,height``.  Lines are split at every
comma; trailing empty fields are dropped (so ``1,M,`` has two fields).  A
height must be ASCII digits with an optional leading sign and fit a 32-bit
signed integer; an id must be ASCII digits that fit a 64-bit signed integer.
Spark's own cast is more lenient (it trims spaces), so every cast is guarded
by an anchored pattern first.  ``\\A`` and ``\\z`` are used instead of ``^``
and ``$`` because Java's ``$`` also matches before a final line break, which
would accept ``"180\\r"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a signed decimal integer text: optional + or -, then ASCII digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# Pattern of an unsigned decimal integer text: ASCII digits only.
UNSIGNED_DIGITS = r"\A[0-9]+\z"

# Reasons a raw line fails the strict parse, in the order they are checked.
FEW_FIELDS = "few_fields"
BAD_ID = "bad_id"
BAD_HEIGHT = "bad_height"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(_col(line), ",", -1)


def field_at(line: str | Column, index: int) -> Column:
    """Zero-based field of a line; NULL when the line has fewer fields."""
    return F.get(split_fields(line), index)


def field_count(line: str | Column) -> Column:
    """Number of fields once trailing empty fields are dropped.

    An empty line counts as one (empty) field, like Java's ``String.split``.
    """
    return F.size(F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1))


def strict_int(text: str | Column, on_error: str = "null") -> Column:
    """Text to INT, accepting only an optional sign and ASCII digits in range.

    ``on_error="null"`` returns NULL for anything else; ``"raise"`` fails the
    task with the offending text, like ``Integer.parseInt``.
    """
    t = _col(text)
    parsed = F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))
    if on_error == "null":
        return parsed
    if on_error == "raise":
        return F.coalesce(
            parsed, F.raise_error(F.concat(F.lit("not a 32-bit integer: "), F.coalesce(t, F.lit("NULL"))))
        ).cast("int")
    raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")


def strict_bigint_unsigned(text: str | Column) -> Column:
    """Text to BIGINT when it is ASCII digits within 64-bit range, else NULL."""
    t = _col(text)
    return F.when(t.rlike(UNSIGNED_DIGITS), t.try_cast("bigint"))


def line_key(line: str | Column, key_index: int = 1) -> Column:
    """The key field of a line, verbatim (case and spaces kept)."""
    return field_at(line, key_index)


def line_value(line: str | Column, value_index: int = 2, on_error: str = "null") -> Column:
    """The measure field of a line under the strict integer rule."""
    return strict_int(field_at(line, value_index), on_error)


def line_id(line: str | Column, id_index: int = 0) -> Column:
    """The id field of a line as BIGINT, or NULL when it breaks the id rule."""
    return strict_bigint_unsigned(field_at(line, id_index))


def failure_reason(line: str | Column) -> Column:
    """First rule a line breaks (few_fields, bad_id, bad_height), NULL if valid."""
    return (
        F.when(field_count(line) < 3, F.lit(FEW_FIELDS))
        .when(line_id(line).isNull(), F.lit(BAD_ID))
        .when(line_value(line).isNull(), F.lit(BAD_HEIGHT))
    )
