"""CSV text split into records and fields with JVM regular expressions.

The dialect is the one the inbox files use: a header record first, fields
separated by commas, double-quote quoting with a doubled quote inside a
quoted field, quoted fields may hold commas and line breaks, records end
with LF or CRLF. Blank lines are skipped.

The patterns use possessive quantifiers, so matching a long quoted value
does not recurse per character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted section only at the start of a field; one elsewhere is text, as in 5" GRILL.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?:{QUOTED})?+[^,\r\n]*+"
# One record: its fields with the commas between them.
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
# One field, each preceded by a comma (the record is prefixed with one).
FIELD_PATTERN = rf",({_FIELD})"
# A field that starts with a quoted section: the section's text and what follows it.
_PARTS = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'

# Field values that mean a missing value, after unquoting.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")


def records(text: Column) -> Column:
    """ARRAY<STRING> of the raw records of a CSV text, header included."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _PARTS, 1), F.lit('""'), F.lit('"'))
    whole = F.concat(inner, F.regexp_extract(field, _PARTS, 2))
    return F.when(field.startswith('"') & field.rlike(_PARTS), whole).otherwise(field)


def fields(record: Column) -> Column:
    """ARRAY<STRING> of the unquoted field values of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def nullify(value: Column) -> Column:
    """NULL for the missing-value tokens, the value itself otherwise."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def field_of(row: Column, position: Column) -> Column:
    """The field at a 1-based header ``position`` (0 when the header lacks the
    column); NULL past the end of a short row."""
    return F.when(position > 0, F.try_element_at(row, position))
