"""Vectorized tokenization, word hashing and n-gram hashing of Arrow text columns within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

SLICE_BYTES = 1 << 20
WHITESPACE = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def make_salts(count: int) -> np.ndarray:
    """Return deterministic, pseudorandom 64-bit salts for ``count`` hash functions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values`` delimited by ``offsets``. Empty runs sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def even_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive runs into slices of about ``target_size`` elements without splitting a run."""
    slice_starts = np.flatnonzero(
        np.diff(offsets[:-1] // target_size, prepend=-1)
    ).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts, len(offsets) - 1])
    )


def text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Group consecutive texts into slices of about ``slice_bytes`` without splitting a text."""
    return even_slices(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), slice_bytes
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Null texts are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: concatenated word bytes in ``data``, byte ``bounds`` per word and word ``offsets`` per text."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> Words:
        """Tokenize texts by splitting on runs of the ASCII ``separators``. A null text has no words."""
        data, offsets = to_bytes(texts)
        in_word = (~byte_lookup_table(separators))[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data[in_word],
            sizes_to_offsets(ends + 1 - starts),
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return from_bytes(self.data, self.bounds)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = pc.dictionary_encode(self.spelled())
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_runs(self.data, self.bounds, seed)


def hash_runs(data: np.ndarray, bounds: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each consecutive, non-empty run of bytes to 64 bits. Different seeds give independent hashes."""
    sizes = np.diff(bounds)
    n_chunks = (sizes + 7) >> 3
    chunk_offsets = concat_ranges(0, n_chunks) << 3
    remaining = np.repeat(sizes, n_chunks) - chunk_offsets
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    values = (
        uint64_view[np.repeat(bounds[:-1], n_chunks) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    values ^= mix64(remaining.view(np.uint64) + make_salts(seed + 1)[seed])
    return np.diff(
        np.cumsum(mix64(values))[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``size``-word window within a text, and per-text offsets into those indices."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word window at each start index by repeatedly doubling the hashed window width."""
    hashes, width = word_hashes, 1
    while width < size:
        step = min(width, size - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width = width + step
    return hashes[starts]


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text_column: str,
    *columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(texts, *columns)`` as an Arrow UDF to slices of whole texts totalling about ``slice_bytes``."""
    return map_slices(
        func,
        result_type,
        pc.binary_length,
        slice_bytes,
        make_valid_utf8(text_column),
        *columns,
    )


def map_slices(
    func: Callable[..., pa.Array],
    result_type: str,
    size_func: Callable,
    slice_size: int,
    *columns: Column,
) -> Column:
    """Apply ``func(*columns)`` as an Arrow UDF to slices of about ``slice_size``, measured on the first column.

    A task's working memory therefore scales with the slice size or its longest row, not with Spark's batch size.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in even_slices(
                sizes_to_offsets(size_func(arrays[0]).fill_null(0).to_numpy()),
                slice_size,
            ):
                yield func(*(array[row_slice] for array in arrays))

    return arrow_udf(map_batches, result_type)(struct(*columns))
