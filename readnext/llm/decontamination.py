"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Windows of each item's size slide over the whole text. Each window's SimHash is looked up in a multi-index of the items
of that size, and each item within the Hamming radius is verified by the exact weighted Jaccard similarity of the
shingles. The corpus is only scanned, never shuffled.

Windows are aligned to a grid whose stride is at most an eighth of their size, and each item is indexed once per
possible alignment. This costs fewer than 24 fingerprints per word, regardless of how many item sizes a benchmark has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    make_valid_utf8,
)

from readnext.llm.blocks import GroupedKeys, settle
from readnext.llm.simhash import HammingIndex, SimHashVotes, hamming_neighbourhoods
from readnext.llm.text import (
    Words,
    even_slices,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
    window_starts,
)
from readnext.numeric.arrow import to_list_array
from readnext.numeric.sparse import steps
from readnext.operators.skew import hash_bucket

INDEX_BYTES = 64 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double, first_word: bigint, words: bigint>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "words": pa.int64(),
    }
)
# Weight of a shingle found in at most one item. Weights are integers so that identical spans get identical fingerprints.
_FULL_WEIGHT = 64
_MIN_STRIDES = 8
_VOTE_BATCH_SIZE = 1 << 13
_SHINGLE_BATCH_SIZE = 1 << 17
_EPSILON = 1e-9


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching a window to a benchmark item.

    A shingle shared by ``n`` items has ``1 / (1 + ln n)`` times the weight of a unique one, which down-weights benchmark
    boilerplate. With the defaults, an item of 15 words or more still meets the threshold with one word changed.

    All fingerprints within ``radius`` bits are verified, so exact copies are always found. Candidates that the Hamming
    blocks return within an additional ``margin`` are verified too, giving over 90% recall at the threshold itself.
    """

    threshold: float = 0.75
    shingle_words: int = 2
    radius: int = 12
    margin: int = 5
    hamming_blocks: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add or replace ``leaks``: the best window for each ``benchmark`` item (``item_id``, ``text``) found in a text.

    Each leak has the ``item_id``, the ``similarity``, the window's zero-based ``first_word`` and its length in ``words``.
    Leaks are sorted by item, and ties go to the earliest window. Words are lowercased runs of letters, marks and
    digits; in scripts without spaces, each character is a word. An item shorter than a shingle is a single shingle,
    and a text shorter than an item is a single window. Texts are never truncated. Texts and items that are null or
    have no words match nothing. Duplicate documents get the same leaks, duplicate items count once, and items with a
    null id are still matched. An empty benchmark produces no leaks, and an empty corpus produces no rows.
    """

    def append_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        return df.withColumn("leaks", array_sort(concat("leaks", leaks)))

    initial_df = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    return _scan_per_index(
        initial_df, append_leaks, benchmark, rule, text_column, index_bytes
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a leak, leaving the rest unchanged."""

    def filter_uncontaminated(df: DataFrame, leaks: Column) -> DataFrame:
        return df.where(F.size(leaks) == 0)

    return _scan_per_index(
        docs, filter_uncontaminated, benchmark, rule, text_column, INDEX_BYTES
    )


def _scan_per_index(
    docs: DataFrame,
    apply_leaks: Callable[[DataFrame, Column], DataFrame],
    benchmark: DataFrame,
    rule: LeakRule,
    text_column: str,
    index_bytes: int,
) -> DataFrame:
    """Shard the benchmark into indexes of an estimated ``index_bytes`` each, and scan the documents once per shard."""
    texts = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    items = texts.where(col("text").isNotNull()).distinct()
    entry_bytes = 8 * sum(
        len(flips)
        for *_, flips in hamming_neighbourhoods(rule.radius, rule.hamming_blocks)
    )
    word_count = map_texts(
        lambda batch: pa.array(_tokenize(batch).counts), "bigint", "text"
    )
    n_entries = (
        items.select(word_count.alias("words"))
        .agg(F.sum(ceil(col("words") / _MIN_STRIDES)))
        .first()[0]
        or 0
    )
    n_shards = max(1, math.ceil(n_entries * entry_bytes / index_bytes))
    items = items.withColumn("part", hash_bucket(n_shards, "item_id", "text"))
    shared_shingles = settle(_find_shared_shingles(items, rule.shingle_words))
    for shard in range(n_shards):
        shard_items = items.where(col("part") == shard).toArrow()
        shard_shingles = (
            shared_shingles.where(array_contains("parts", shard))
            .drop("parts")
            .toArrow()
        )
        sizes = np.minimum(_tokenize(shard_items["text"]).counts, rule.shingle_words)
        distinct_sizes = np.unique(sizes[sizes > 0]).tolist()
        indexes = [
            _ItemIndex(shard_items.filter(sizes == size), shard_shingles, size, rule)
            for size in distinct_sizes
        ]
        # Checkpoint so that executors can release one index before loading the next.
        docs = apply_leaks(
            settle(docs) if shard else docs,
            map_texts(partial(_find_batch_leaks, indexes), _LEAKS_SCHEMA, text_column),
        )
    return docs


def _find_shared_shingles(items: DataFrame, size: int) -> DataFrame:
    """Return each ``shingle`` found in multiple items, with its item count (``holders``) and shards (``parts``)."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = _hash_shingles(_tokenize(texts), size)
        return to_list_array(offsets, shingles.view(np.int64))

    item_shingles = items.withColumn(
        "shingle",
        explode(array_distinct(map_texts(extract_shingles, "array<bigint>", "text"))),
    )
    shingle_counts = item_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), collect_set("part").alias("parts")
    )
    return shingle_counts.where(col("holders") > 1)


def _find_batch_leaks(indexes: list[_ItemIndex], texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    leaks = [[] for _ in range(len(texts))]
    for index in indexes:
        for text_idx, leak in index.best_windows(words):
            leaks[text_idx].append(leak)
    return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


class _ShingleBags(NamedTuple):
    """Weighted shingles for a batch of texts."""

    shingles: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    def votes(
        self, positions: slice | np.ndarray, max_span_length: int
    ) -> SimHashVotes:
        return SimHashVotes.of(
            self.shingles[positions], self.weights[positions], max_span_length
        )

    def fingerprints(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each span. Spans must be non-empty."""
        hashes = np.empty(len(starts), np.uint64)
        for batch in even_slices(sizes_to_offsets(sizes), _VOTE_BATCH_SIZE):
            votes = self.votes(
                concat_ranges(starts[batch], sizes[batch]), int(sizes[batch].max())
            )
            hashes[batch] = votes.at(sizes_to_offsets(sizes[batch])).fingerprints(1)
        return hashes

    def rows(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle and weight matrices with one row per span, padded with zero-weight shingles."""
        relative_positions = np.arange(sizes.max())
        positions = starts[:, None] + relative_positions
        in_span = relative_positions < sizes[:, None]
        return (
            self.shingles.take(positions, mode="clip"),
            self.weights.take(positions, mode="clip").view(np.int8) * in_span,
        )


class _FingerprintIndex(NamedTuple):
    """Index of ``items`` by fingerprints of ``size`` shingles, with ``skipped`` leading shingles omitted for alignment."""

    stride: int
    size: int
    items: np.ndarray
    skipped: np.ndarray
    index: HammingIndex


class _ItemIndex:
    """Benchmark items as weighted shingles of ``size`` words, with a fingerprint index per stride and window size."""

    def __init__(
        self, items: pa.Table, shared_shingles: pa.Table, size: int, rule: LeakRule
    ) -> None:
        self.size = size
        self.rule = rule
        self.ids = items["item_id"].to_pylist()
        self.phrases = shared_shingles["shingle"].combine_chunks()
        item_counts = np.append(shared_shingles["holders"], 1)
        self.phrase_weights = np.rint(_FULL_WEIGHT / (1 + np.log(item_counts))).astype(
            np.uint8
        )
        self.items = self._bags(_tokenize(items["text"]))
        self.lengths = np.diff(self.items.offsets)

        strides = 1 << np.log2(np.maximum(self.lengths // _MIN_STRIDES, 1)).astype(int)
        entry_items = np.repeat(np.arange(len(strides)), strides)
        skipped = concat_ranges(0, strides)
        sizes = (
            (self.lengths[entry_items] - skipped)
            // strides[entry_items]
            * strides[entry_items]
        )
        fingerprints = self.items.fingerprints(
            self.items.offsets[entry_items] + skipped, sizes
        )
        self.shelves = []
        for stride, length in sorted(
            set(zip(strides[entry_items].tolist(), sizes.tolist()))
        ):
            mask = (strides[entry_items] == stride) & (sizes == length)
            index = HammingIndex.of(
                fingerprints[mask], rule.radius, rule.hamming_blocks
            )
            self.shelves.append(
                _FingerprintIndex(
                    stride, length, entry_items[mask], skipped[mask], index
                )
            )

    def best_windows(
        self, words: Words
    ) -> Iterator[tuple[int, tuple[int, float, int, int]]]:
        """Yield ``(text index, leak)`` for the best-matching window of each item in each text.

        A candidate may be off by a few words, so neighbouring windows are also verified if it reaches half the threshold.
        """
        bags = self._bags(words)
        threshold = self.rule.threshold - _EPSILON
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for candidates in self._candidates(bags):
            (texts, items, starts), _ = self._verified(bags, candidates, threshold / 2)
            max_shifts = np.ceil(self.lengths[items] * (1 - threshold)).astype(int)
            for batch in even_slices(sizes_to_offsets(max_shifts), _SHINGLE_BATCH_SIZE):
                counts = 2 * max_shifts[batch] + 1
                neighbours = (
                    texts[batch].repeat(counts),
                    items[batch].repeat(counts),
                    concat_ranges((starts - max_shifts)[batch], counts),
                )
                matches, similarities = self._verified(
                    bags, np.stack(neighbours), threshold
                )
                for (text_idx, item_idx, start), similarity in zip(
                    matches.T.tolist(), similarities.tolist()
                ):
                    best_matches[text_idx, item_idx] = max(
                        best_matches.get((text_idx, item_idx), ()), (similarity, -start)
                    )
        for (text_idx, item_idx), (similarity, negated_start) in best_matches.items():
            size = min(
                self.lengths[item_idx],
                bags.offsets[text_idx + 1] - bags.offsets[text_idx],
            )
            yield text_idx, (
                self.ids[item_idx],
                similarity,
                -negated_start,
                size + self.size - 1,
            )

    def _candidates(self, bags: _ShingleBags) -> Iterator[np.ndarray]:
        """Yield arrays with one (text index, item index, start shingle) column per approximate fingerprint match."""
        counts = np.diff(bags.offsets)
        short_texts = np.flatnonzero((counts > 0) & (counts < self.lengths.max()))
        text_fingerprints = bags.fingerprints(
            bags.offsets[short_texts], counts[short_texts]
        )
        short_masks = [
            (size_index, counts[short_texts] < size_index.size)
            for size_index in self.shelves
        ]
        yield self._near(
            bags,
            [
                (size_index, bags.offsets[short_texts[mask]], text_fingerprints[mask])
                for size_index, mask in short_masks
            ],
        )

        relative_positions = np.append(concat_ranges(0, counts), 0)
        remaining = np.repeat(counts, counts) - concat_ranges(0, counts)
        for batch in steps(len(remaining), _SHINGLE_BATCH_SIZE):
            offsets = range(batch.start, batch.stop, _VOTE_BATCH_SIZE)
            windows_by_index = zip(
                self.shelves,
                *(
                    self._windows(bags, relative_positions, remaining, offset)
                    for offset in offsets
                ),
            )
            yield self._near(
                bags,
                [
                    (size_index, *map(np.concatenate, zip(*chunks)))
                    for size_index, *chunks in windows_by_index
                ],
            )

    def _windows(
        self,
        bags: _ShingleBags,
        relative_positions: np.ndarray,
        remaining: np.ndarray,
        offset: int,
    ) -> list[tuple[np.ndarray, ...]]:
        """For each fingerprint index, return the starts and fingerprints of windows starting in the batch at ``offset``."""
        max_length, windows = int(self.lengths.max()), []
        votes = bags.votes(
            slice(offset, offset + _VOTE_BATCH_SIZE + max_length), max_length
        )
        for stride, size_indexes in groupby(
            self.shelves, lambda size_index: size_index.stride
        ):
            grid = np.flatnonzero(
                relative_positions[offset : offset + len(votes)] & stride - 1 == 0
            )
            grid_votes = votes.at(grid)
            starts = (
                offset + grid[grid < min(_VOTE_BATCH_SIZE, len(remaining) - offset)]
            )
            max_sizes = remaining[starts]
            for size_index in size_indexes:
                valid_indices = np.flatnonzero(max_sizes >= size_index.size)
                windows.append(
                    (
                        starts.take(valid_indices),
                        grid_votes.fingerprints(size_index.size // stride).take(
                            valid_indices
                        ),
                    )
                )
        return windows

    def _near(
        self,
        bags: _ShingleBags,
        windows: list[tuple[_FingerprintIndex, np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        candidates = []
        for size_index, starts, fingerprints in windows:
            queries, matches = size_index.index.search(fingerprints, self.rule.margin)
            texts = np.searchsorted(bags.offsets, starts[queries], "right") - 1
            candidates.append(
                [
                    texts,
                    size_index.items[matches],
                    starts[queries] - bags.offsets[texts] - size_index.skipped[matches],
                ]
            )
        return np.hstack(candidates)

    def _verified(
        self, bags: _ShingleBags, candidates: np.ndarray, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Clamp candidates to text bounds, deduplicate, and return those meeting ``min_similarity`` with their scores."""
        texts, items, starts = candidates
        counts = np.diff(bags.offsets)
        clamped_starts = np.minimum(starts, counts[texts] - self.lengths[items]).clip(0)
        texts, items, starts = distinct = GroupedKeys.group(
            texts, items, clamped_starts
        ).distinct
        lengths = self.lengths[items]
        similarities = np.empty(len(items))
        for batch in steps(len(items), _SHINGLE_BATCH_SIZE // lengths.max(initial=1)):
            window_rows = bags.rows(
                bags.offsets[texts[batch]] + starts[batch],
                np.minimum(counts[texts[batch]], lengths[batch]),
            )
            item_rows = self.items.rows(
                self.items.offsets[items[batch]], lengths[batch]
            )
            similarities[batch] = _weighted_jaccard(*window_rows, *item_rows)
        return (
            distinct[:, similarities >= min_similarity],
            similarities[similarities >= min_similarity],
        )

    def _bags(self, words: Words) -> _ShingleBags:
        shingles, offsets = _hash_shingles(words, self.size)
        weight_indices = (
            pc.index_in(shingles.view(np.int64), self.phrases).fill_null(-1).to_numpy()
        )
        return _ShingleBags(shingles, offsets, self.phrase_weights[weight_indices])


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    spaced = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " "),
        _UNSPACED_SCRIPTS,
        r" \0 ",
    )
    return Words.of(pc.utf8_lower(spaced), _SEPARATORS)


def _hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts, offsets = window_starts(words.offsets, size)
    return window_hashes(words.hashes(), starts, size), offsets


def _weighted_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity of two shingle bags: intersection weight over union weight."""
    # Replace one byte of each shingle hash with its signed weight, so that a plain sort keeps them together.
    packed = np.hstack([shingles, other_shingles]) << 8 | np.hstack(
        [weights, -other_weights]
    ).view(np.uint8)
    packed.sort(axis=1)
    hashes = packed >> 8
    signed_weights = packed.astype(np.int8)
    # Only the few shingles that occur more than once can be in the intersection.
    is_duplicate = np.zeros(hashes.size + 1, bool)
    is_duplicate[:-1].reshape(hashes.shape)[:, 1:] = hashes[:, 1:] == hashes[:, :-1]
    positions = np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])
    is_first = ~is_duplicate[positions]
    duplicate_weights = signed_weights.take(positions)
    min_weights = np.minimum(
        *(
            np.bincount(is_first.cumsum() - 1, side.clip(0))
            for side in (duplicate_weights, -duplicate_weights)
        )
    )
    intersection = np.bincount(
        positions[is_first] // hashes.shape[1], min_weights, len(hashes)
    )
    return intersection / (np.abs(signed_weights).sum(axis=1) - intersection)
