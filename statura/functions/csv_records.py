"""Quoted CSV records from whole-file text, with Java regular expressions.

The dialect: records end at LF or CRLF outside quotes; fields are split at
commas; a field that starts with a double quote runs to its closing quote, a
doubled quote inside stands for one quote, and commas and line breaks inside
belong to the field.  Backslash is an ordinary character.  Blank lines give no
record.  A record whose closing quote is followed by anything other than a
comma or a line end (or whose quote is never closed) is malformed: it runs to
the end of the line where that happens and is kept as its raw text.

Everything runs inside the JVM (``regexp_extract_all`` and higher-order
functions), so splitting stays in whole-stage code generation.  Each match of
``RECORD_PATTERN`` is one record plus its line end; group 1 holds a well-formed
record and group 2 a malformed one.  Possessive quantifiers keep matching
linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: opening quote, then non-quotes or doubled quotes, closing quote.
QUOTED_FIELD = r'"(?:[^"]|"")*+"'
# A plain field: does not start with a quote; never holds a comma or a line end.
PLAIN_FIELD = r'(?:[^",\r\n]|\r(?!\n))(?:[^,\r\n]|\r(?!\n))*+'
# Any field, possibly empty.
FIELD = rf"(?:{QUOTED_FIELD}|{PLAIN_FIELD}|)"
# A line end, or the end of the text.
LINE_END = r"(?:\r?\n|\z)"
# Rest of the current line, up to (not including) its line end.
REST_OF_LINE = r"(?:[^\r\n]|\r(?!\n))*+"
# One record: well-formed (group 1) or malformed (group 2), then its line end.
RECORD_PATTERN = (
    rf"(?:({FIELD}(?:,{FIELD})*+){LINE_END}"
    rf"|((?:{FIELD},)*(?:{QUOTED_FIELD}|\"){REST_OF_LINE}){LINE_END})"
)
# One field of a well-formed record: preceded by the record start or a comma.
FIELD_PATTERN = rf"(?<=^|,)({QUOTED_FIELD}|[^,]*)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_records(content: str | Column) -> Column:
    """ARRAY<STRUCT<raw STRING, malformed BOOLEAN>> of a file's records, blank lines dropped."""
    text = _col(content)
    good = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    bad = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 2)
    pairs = F.arrays_zip(good.alias("good"), bad.alias("bad"))
    records = F.transform(
        pairs,
        lambda p: F.struct(
            F.when(p["bad"] != "", p["bad"]).otherwise(p["good"]).alias("raw"),
            (p["bad"] != "").alias("malformed"),
        ),
    )
    return F.filter(records, lambda r: r["raw"] != "")


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def record_fields(raw: str | Column, malformed: str | Column) -> Column:
    """Fields of a record as text; a malformed record is one field holding its raw text."""
    r = _col(raw)
    fields = F.transform(F.regexp_extract_all(r, F.lit(FIELD_PATTERN), 1), unquote)
    return F.when(_col(malformed), F.array(r)).otherwise(fields)
