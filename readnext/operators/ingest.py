"""Validation of incoming CSV data against declared schemas.

Every record gets the first ``status`` that applies: ``'shape'`` if its field count does not match the header's,
``'number'`` if a timestamp or id is not a 64-bit integer, ``'type'`` if the event type is unknown, else ``'ok'``.
Parsed values are null unless the status is ``'ok'``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count_if,
    explode,
    get,
    greatest,
    posexplode_outer,
    when,
    zeroifnull,
)

from readnext.functions import csv
from readnext.functions.events import event_strength

STATUS_OK = "ok"
BAD_SHAPE = "shape"
BAD_NUMBER = "number"
BAD_TYPE = "type"


class Field(NamedTuple):
    """A mapping from a source CSV column to its name and type in the target table."""

    header: str
    name: str
    type: str


# Schemas of the two source formats.
EVENT_FIELDS = (
    Field("timestamp", "ts", "bigint"),
    Field("eventType", "event_type", "string"),
    Field("contentId", "item_id", "bigint"),
    Field("personId", "user_id", "bigint"),
    Field("sessionId", "session_id", "bigint"),
    Field("userAgent", "user_agent", "string"),
    Field("userRegion", "user_region", "string"),
    Field("userCountry", "user_country", "string"),
)
ARTICLE_FIELDS = (
    Field("timestamp", "ts", "bigint"),
    Field("eventType", "event_type", "string"),
    Field("contentId", "item_id", "bigint"),
    Field("authorPersonId", "author_id", "bigint"),
    Field("authorSessionId", "author_session_id", "bigint"),
    Field("url", "url", "string"),
    Field("title", "title", "string"),
    Field("text", "body", "string"),
    Field("lang", "lang", "string"),
)


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.where(col("line_no") == 1).distinct()


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines after the header, deduplicating any that were delivered more than once."""
    return lines.where(col("line_no") > 1).distinct()


def parse_event_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse ``get_data_lines`` output into a ``status`` and typed values, using each file's own header."""
    parsed_headers = headers.select(
        "file_id", csv.fields(col("line_text")).alias("header")
    )
    records = lines.join(
        parsed_headers.select("file_id", *_header_layout(EVENT_FIELDS)),
        "file_id",
        "left",
    )
    extra_checks = {BAD_TYPE: event_strength(col("event_type")).isNull()}
    return _validate(
        records, ["file_id", "line_no"], "line_text", EVENT_FIELDS, extra_checks
    )


def parse_article_files(files: DataFrame) -> DataFrame:
    """Parse each record after the header into a ``status`` and typed values, numbering records from 1 per file."""
    split_files = files.select("file_id", csv.records(col("csv_text")).alias("records"))
    with_layout = split_files.withColumn(
        "header", csv.fields(get("records", 0))
    ).select("*", *_header_layout(ARTICLE_FIELDS))
    records = with_layout.select(
        "*", posexplode_outer("records").alias("record_no", "record_text")
    )
    return _validate(
        records.where(col("record_no") > 0),
        ["file_id", "record_no"],
        "record_text",
        ARTICLE_FIELDS,
        {},
    )


def parse_article_records(records: DataFrame) -> DataFrame:
    """Parse like ``parse_article_files``, for files already split into records with the header as record 0."""
    headers = records.where(col("record_no") == 0).select(
        "file_id", csv.fields(col("record_text")).alias("header")
    )
    with_layout = records.where(col("record_no") > 0).join(
        headers.select("file_id", *_header_layout(ARTICLE_FIELDS)), "file_id"
    )
    return _validate(
        with_layout, ["file_id", "record_no"], "record_text", ARTICLE_FIELDS, {}
    )


def build_load_report(parsed_lines: DataFrame) -> DataFrame:
    """Report each file's accepted event count, total event strength and rejected line counts by status."""
    status = col("status")
    return parsed_lines.groupBy("file_id").agg(
        count_if(status == STATUS_OK).alias("accepted"),
        zeroifnull(F.sum(event_strength(col("event_type")))).alias("strength"),
        *(
            count_if(status == reason).alias(f"bad_{reason}")
            for reason in (BAD_SHAPE, BAD_NUMBER, BAD_TYPE)
        ),
    )


def _header_layout(fields: Sequence[Field]) -> list[Column]:
    """Return the column count of ``header`` as ``width`` and each field's index as ``places`` (-1 if missing)."""
    field_indices = array(
        *((array_position("header", field.header) - 1).cast("int") for field in fields)
    )
    return [array_size("header").alias("width"), field_indices.alias("places")]


def _validate(
    records: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    fields: Sequence[Field],
    extra_checks: Mapping[str, Column],
) -> DataFrame:
    def parse_field(index: int, field: Field) -> Column:
        raw_value = get("cells", col("places")[index])
        return csv.parse_long(raw_value) if field.type == "bigint" else raw_value

    # Exploding a single-element array stops Spark from re-parsing the record for every filter on its status.
    tokenised = records.select(
        *key_cols,
        text_col,
        "width",
        "places",
        explode(array(csv.fields(col(text_col)))).alias("cells"),
    )
    typed = tokenised.withColumns(
        {field.name: parse_field(index, field) for index, field in enumerate(fields)}
    )

    has_expected_width = (array_size("cells") == col("width")).eqNullSafe(True)
    has_invalid_number = greatest(
        *(col(field.name).isNull() for field in fields if field.type == "bigint")
    )
    status = when(~has_expected_width, BAD_SHAPE).when(has_invalid_number, BAD_NUMBER)
    for reason, is_invalid in extra_checks.items():
        status = status.when(is_invalid, reason)
    value_cols = (
        when(col("status") == STATUS_OK, col(field.name)).alias(field.name)
        for field in fields
    )
    return typed.withColumn("status", status.otherwise(STATUS_OK)).select(
        *key_cols, "status", *value_cols, text_col
    )
