"""Readers that load folders of delivered CSV files into the raw schemas validated during ingestion.

Large files are read in parallel: each task numbers the rows in its own input split, and per-split counts provide the
offsets. A byte-order mark at the start of a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from readnext.functions.csv import ends_inside_quotes
from readnext.operators.ranking import with_row_number
from readnext.scratch import materialize
from readnext.sources.tables import Table

_SPLIT_KEY = ["file_id", "split"]


class Manifest:
    """A persistent mapping from each delivered file's ``path`` to its ``file_id``.

    Ids increase with each delivery. Within a delivery, they follow the natural sort order of the paths.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.files = Table(spark, path, "path string, file_id bigint")

    def register(self, folder: str) -> DataFrame:
        """Assign ids to new files in ``folder``, which may also be a single file, and return the full manifest."""
        listed_files = (
            self.spark.read.format("binaryFile")
            .load(folder)
            .select(col("_metadata.file_path").alias("path"))
        )
        registered_files = self.files.read()
        new_files = materialize(
            listed_files.join(registered_files, "path", "left_anti")
        )
        if not new_files.isEmpty():
            sort_key = regexp_replace(
                regexp_replace("path", "([0-9]+)", "0" * 20 + "$1"),
                "0*([0-9]{20,})",
                "$1",
            )
            numbered_files = with_row_number(new_files, [sort_key, "path"], "file_id")
            self.files.append(
                numbered_files.withColumn(
                    "file_id", col("file_id") + registered_files.count()
                )
            )
        return self.files.read()


def read_csv_lines(folder: str, manifest: Manifest) -> DataFrame:
    """Read CSV files with single-line records as ``(file_id, line_no, line_text)``."""
    lines = _read_lines(folder, manifest)
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets = split_stats.select(
        *_SPLIT_KEY, (cumulative_lines - col("last")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).cast("int")
    return lines.join(offsets, _SPLIT_KEY).select(
        "file_id", line_no.alias("line_no"), "line_text"
    )


def read_csv_records(folder: str, manifest: Manifest) -> DataFrame:
    """Read CSV files with multiline quoted fields as ``(file_id, record_no, record_text)``. The header is record 0.

    A task cannot know whether its split starts inside quotes, so it counts records for both initial states. A second
    pass over the splits' final states then determines which one applies.
    """
    lines = _read_lines(folder, manifest, separator="\n")
    lines = lines.withColumn(
        "cases",
        array(*(_split_parser_state(starts_inside) for starts_inside in (0, 1))),
    )

    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_quote, stays_quoted = (
        col("cases")[starts_inside]["inside"] == 1 for starts_inside in (0, 1)
    )
    state = col("cases")[col("starts_inside")]
    initial_states = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(max_by("cases", "serial").alias("cases"))
        .withColumn(
            "starts_inside",
            _ends_inside_quotes(preceding_splits, opens_quote, stays_quoted, 0),
        )
        .withColumn(
            "earlier_records",
            zeroifnull(F.sum(state["records"]).over(preceding_splits)),
        )
        .drop("cases")
    )

    in_quotes = state["inside"] == 1
    record_no = (
        col("earlier_records") + state["records"] - (~in_quotes).cast("int")
    ).cast("int")
    record_lines = lines.join(initial_states, _SPLIT_KEY).where(
        in_quotes | ~_is_blank()
    )
    text = array_join(
        sort_array(collect_list(struct("split", "serial", "line_text")))["line_text"],
        "\n",
    )
    records = record_lines.groupBy("file_id", record_no.alias("record_no"))
    return materialize(
        records.agg(regexp_replace(text, r"\r\z", "").alias("record_text"))
    )


def _split_parser_state(starts_inside: int) -> Column:
    """Return whether each line ends ``inside`` quotes and the running count of completed ``records`` in its split."""
    window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opens_quote = ends_inside_quotes(col("line_text"))
    stays_quoted = ends_inside_quotes(concat(lit('"'), "line_text"))
    in_quotes = _ends_inside_quotes(window, opens_quote, stays_quoted, starts_inside)
    return struct(
        in_quotes.alias("inside"),
        count_if((in_quotes == 0) & ~_is_blank()).over(window).alias("records"),
    )


def _ends_inside_quotes(
    window: WindowSpec, opens_quote: Column, stays_quoted: Column, starts_inside: int
) -> Column:
    """Return 1 if the text chunks in ``window`` end inside quotes, otherwise 0, using only running aggregates.

    A chunk's end state is ``opens_quote`` if it starts outside quotes, and ``stays_quoted`` if it starts inside.
    """
    # Each chunk either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    toggle_count = count_if(opens_quote & ~stays_quoted).over(window)
    reset_offset = last(
        when(opens_quote == stays_quoted, opens_quote.cast("int") - toggle_count),
        ignorenulls=True,
    ).over(window)
    return pmod(coalesce(reset_offset, lit(starts_inside)) + toggle_count, lit(2)).cast(
        "int"
    )


def _is_blank() -> Column:
    return col("line_text").isin("", "\r")


def _read_lines(
    folder: str, manifest: Manifest, separator: str | None = None
) -> DataFrame:
    lines = manifest.spark.read.text(folder, lineSep=separator).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    return materialize(lines.join(manifest.register(folder), "path").drop("path"))
