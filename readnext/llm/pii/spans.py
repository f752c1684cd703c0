"""Column expressions that find and replace text spans in near-linear time, regardless of the number of spans."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from readnext.functions.lists import let

CONTEXT_CHARACTERS = 40

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in a logarithmic number of passes over the array."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        zero = lit(0)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), zero)),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(passes, array.cast("array<int>"), scan_step)

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their ``start`` and ``end`` (code points), ``value`` and context.

    The ``before`` and ``after`` context never extends into a neighbouring match. The pattern must not match the empty
    string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)


def with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(spans, max_ends)``, where ``max_ends[i]`` is the maximum end among the first ``i`` spans.

    The spans must be sorted by start.
    """

    def compute_max_ends(sorted_spans: Column) -> Column:
        return prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)

    return let(
        spans,
        lambda sorted_spans: let(
            compute_max_ends(sorted_spans),
            lambda max_ends: func(sorted_spans, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans in a text. Spans must be sorted by start and may overlap; any covered by earlier ones are skipped."""

    def rewrite(sorted_spans: Column, max_ends: Column) -> Column:
        def join_segments(encoded_text: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                # Prepend a BOM so the decoder does not consume a leading U+FEFF that belongs to the segment.
                segment = substr(
                    encoded_text, 4 * start + 1, 4 * greatest(end - start, lit(0))
                )
                return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

            def build_segment(span: Column, i: Column) -> Column:
                prev_end = max_ends[i]
                return when(
                    span["end"] > prev_end,
                    concat(slice_text(prev_end, span["start"]), replacement(span)),
                )

            return concat_ws(
                "",
                transform(sorted_spans, build_segment),
                slice_text(element_at(max_ends, -1), length(text)),
            )

        # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding characters.
        return when(
            size(sorted_spans) > 0, let(encode(text, "UTF-32"), join_segments)
        ).otherwise(text)

    return with_running_max_end(spans, rewrite)
