"""Cross-document passage deduplication with a count-min sketch prefilter.

1. Each block of documents counts its word windows in a count-min sketch. The sketch width scales with corpus size to
   keep it selective, so it is stored sparsely and merged by key range, never on a single node.
2. A count-min sketch never underestimates, so a window with an estimated count of one is unique. Only the remaining
   candidates are grouped, by a 128-bit fingerprint of their words, to find the first document containing each.
3. Each block removes the words covered by windows that occur in an earlier document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from readnext.llm.blocks import BLOCK_BYTES, GroupedKeys, TextBlocks
from readnext.llm.text import (
    Words,
    mix64,
    sizes_to_offsets,
    offsets_to_run_ids,
    run_sums,
    make_salts,
    window_hashes,
    window_starts,
)
from readnext.numeric.arrow import to_list_array

WINDOW_WORDS = 13


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a count-min sketch whose counters are indexed in row-major order."""

    depth: int
    width: int

    def counters(self, hashes: np.ndarray) -> GroupedKeys:
        """Return the counters that the items increment, one per sketch row for each item."""
        row_salts = enumerate(make_salts(self.depth))
        return GroupedKeys.group(
            np.concatenate(
                [
                    mix64(hashes + salt) % self.width + row * self.width
                    for row, salt in row_salts
                ]
            )
        )

    def estimates(self, hashes: np.ndarray, merged_counts: np.ndarray) -> np.ndarray:
        """Return an upper bound on each item's count, given the merged values of ``counters(hashes)``."""
        return (
            self.counters(hashes)
            .spread(merged_counts)
            .reshape(self.depth, len(hashes))
            .min(axis=0)
        )


def remove_repeats(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by
    single spaces. Words are split on ASCII whitespace and compared without normalisation, and all windows are matched
    against the original input. The sketch size affects only performance, never the result.

    Null text is treated as empty, and a text shorter than the window keeps all its words. Rows that share an id, such
    as duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from matching. Other
    columns are ignored, and empty input returns an empty result.
    """
    rows = docs.select(
        col(id_column).cast("bigint").alias("id"), col(text_column).alias("text")
    )
    blocks = TextBlocks.deal(rows, ["id", "text"], block_bytes)
    sketch = CountMinSketch(
        sketch_depth, max(1, int(blocks.text_bytes * counters_per_byte))
    )

    def count_windows(block: pa.Table) -> tuple[GroupedKeys, np.ndarray]:
        counters = sketch.counters(_Windows.of(block, window_size).hashes)
        return counters, counters.counts

    def find_candidates(block: pa.Table, merged_counts: np.ndarray) -> _Windows:
        windows = _Windows.of(block, window_size)
        return windows.where(sketch.estimates(windows.hashes, merged_counts) > 1)

    def find_min_doc_ids(
        block: pa.Table, merged_counts: np.ndarray
    ) -> tuple[GroupedKeys, np.ndarray]:
        windows = find_candidates(block, merged_counts)
        groups = windows.groups()
        return groups, groups.reduce(np.minimum, windows.ids)

    def deduplicate_block(
        block: pa.Table, merged_counts: np.ndarray, min_ids: np.ndarray
    ) -> pa.Table:
        windows = find_candidates(block, merged_counts)
        return _remove_windows(
            block["id"], windows.where(windows.groups().spread(min_ids) < windows.ids)
        )

    merged_sketch = blocks.tally(
        count_windows, np.add, key_space=sketch.depth * sketch.width
    )
    min_doc_ids = blocks.tally(find_min_doc_ids, np.minimum, merged_sketch, key_lanes=2)
    schema = "id bigint, n_words bigint, n_removed bigint, kept_text binary"
    return blocks.apply(deduplicate_block, schema, merged_sketch, min_doc_ids).select(
        col("id").alias(id_column),
        "n_words",
        "n_removed",
        col("kept_text").cast("string"),
    )


@dataclass(frozen=True)
class _Windows:
    """A subset of a block's word windows, each with its start index, document id and hash."""

    words: Words
    size: int
    starts: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, size: int) -> _Windows:
        words = Words.of(block["text"])
        starts, offsets = window_starts(words.offsets, size)
        row_indices = offsets_to_run_ids(offsets)
        ids = block["id"].fill_null(0).to_numpy()[row_indices]
        windows = cls(
            words, size, starts, ids, window_hashes(words.hashes(), starts, size)
        )
        return windows.where(block["id"].is_valid().to_numpy()[row_indices])

    def where(self, mask: np.ndarray) -> _Windows:
        return _Windows(
            self.words, self.size, self.starts[mask], self.ids[mask], self.hashes[mask]
        )

    def groups(self) -> GroupedKeys:
        return GroupedKeys.group(
            self.hashes,
            window_hashes(self.words.hashes(seed=1), self.starts, self.size),
        )


def _remove_windows(ids: pa.ChunkedArray, windows: _Windows) -> pa.Table:
    words = windows.words
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    coverage_deltas[windows.starts] += 1
    coverage_deltas[windows.starts + windows.size] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    kept_counts = run_sums(keep_mask, words.offsets)
    text = pc.binary_join(
        to_list_array(sizes_to_offsets(kept_counts), words.spelled().filter(keep_mask)),
        b" ",
    )
    return pa.table(
        {
            "id": ids,
            "n_words": words.counts,
            "n_removed": words.counts - kept_counts,
            "kept_text": text,
        }
    )
