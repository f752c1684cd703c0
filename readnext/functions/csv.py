"""Column expressions for strict CSV parsing (RFC 4180).

Spark's CSV reader requires the same column order in all files and silently repairs malformed quoting. Column order
varies between deliveries, and malformed records must be quarantined, so fields are extracted with regexes instead.
All quantifiers are possessive: matching takes linear time and constant stack space, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from readnext.functions.lists import let

_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|[^",]*+)'
# Tolerates stray quotes, so that a malformed field invalidates only its own record.
_LENIENT_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def records(csv_text: Column) -> Column:
    """Split a file's contents into records, dropping line endings and blank lines."""
    pattern = rf"({_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(csv_text, lit(pattern), 1), "")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_LENIENT_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, with empty fields as null. Return null if the quoting is malformed."""
    # Matching stops at the first malformed field, so rejoining the matched fields no longer reproduces the record.
    matched = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return let(
        matched,
        lambda raw: when(array_join(raw, ",") == record, transform(raw, _unquote)),
    )


def parse_long(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null on any other input or on overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
