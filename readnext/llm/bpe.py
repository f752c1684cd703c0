"""Byte-level BPE encoding and decoding. Encoding traverses a trie of distinct words.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix. Storing only the last token of
each prefix therefore describes the encodings of all prefixes, and it can be derived from the last tokens of shorter
ones. The distinct words in a slice of texts are inserted into a trie, and a single depth-first traversal computes that
state once per node.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from readnext.llm.blocks import BLOCK_BYTES
from readnext.llm.text import (
    map_slices,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    run_sums,
    to_bytes,
)
from readnext.llm.word_splitter import WordSplitter, build_word_splitter
from readnext.numeric.arrow import to_list_array

# Bytes that map to their own code points in byte-level vocabulary files.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_NONE = -1


@dataclass(frozen=True)
class WordTrie:
    """A trie stored as node ``depths`` and byte ``labels`` in depth-first order, plus each word's path of nodes."""

    depths: np.ndarray
    labels: np.ndarray
    paths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sorted_words: pa.Array) -> WordTrie:
        """Build a trie from sorted, distinct, non-empty words. Each adds the nodes not shared with the previous one."""
        data, offsets = to_bytes(sorted_words)
        sizes = np.diff(offsets)
        positions = np.arange(len(data))
        depths = concat_ranges(1, sizes)
        previous_size = np.repeat(np.append(0, sizes)[:-1], sizes)
        mismatches = np.append(
            0,
            np.cumsum(
                (depths > previous_size) | (data != data[positions - previous_size])
            ),
        )
        is_new = mismatches[1:] > np.repeat(mismatches[offsets[:-1]], sizes)
        # A byte in a shared prefix maps to the most recently added node at the same depth.
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        paths = np.empty(len(data), np.int64)
        paths[by_depth] = (np.cumsum(is_new) - 1)[
            by_depth[np.maximum.accumulate(positions * is_new[by_depth])]
        ]
        return cls(depths[is_new], data[is_new], paths, offsets)


@dataclass(frozen=True)
class Merges:
    """BPE merge rules over tokens numbered by rank: 0 to 255 are the bytes, and each merge takes the next rank."""

    merged: dict[tuple[int, int], int]
    right_parts: list[int]
    sizes: list[int]

    def last_tokens(self, trie: WordTrie) -> np.ndarray:
        """Return the last token in the encoding of each node's prefix. A stack holds those of the node's ancestors."""
        stack = [_NONE] * (int(trie.depths.max(initial=0)) + 1)
        states = []
        sizes, cache = self.sizes, {}
        for depth, token in zip(trie.depths.tolist(), trie.labels.tolist()):
            while (left := stack[depth - sizes[token]]) != _NONE:
                merged_token = cache.get(pair := left * len(sizes) + token)
                if merged_token is None:
                    merged_token = cache[pair] = self._grow(left, token)
                if merged_token == _NONE:
                    break
                token = merged_token
            stack[depth] = token
            states.append(token)
        return np.array(states, np.int64)

    def _grow(self, left: int, token: int) -> int:
        """Return what ``token`` next merges into after a prefix whose encoding ends in ``left``, or ``_NONE``.

        As the prefix is merged, its last token is each right descendant of ``left`` in turn, shortest first, and then
        ``left`` itself. ``token`` merges with the first of these for which that merge has a lower rank than the merge
        with its left neighbour.
        """
        merged_token, parent_rank = _NONE, len(self.sizes)
        while left != _NONE:
            if (candidate := self.merged.get((left, token), parent_rank)) < parent_rank:
                merged_token = candidate
            left, parent_rank = self.right_parts[left], left
        return merged_token

    def encode(self, sorted_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and per-word offsets of distinct, sorted words by backtracking along their trie paths."""
        trie = WordTrie.of(sorted_words)
        states = self.last_tokens(trie)[trie.paths]
        sizes = np.array(self.sizes)
        is_token_end = np.zeros(len(states), bool)
        starts = trie.offsets[:-1]
        positions = trie.offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - sizes[states[positions]]
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
        return states[is_token_end], sizes_to_offsets(
            run_sums(is_token_end, trie.offsets)
        )


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer: merge rules, rank-to-id and id-to-bytes mappings, and special tokens."""

    merges: Merges
    ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]
    splitter: WordSplitter

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file on the driver. Unsupported tokenizer types raise ``ValueError``."""
        config = json.loads(Path(path).read_text("utf-8"))
        _check_supported(config)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(code): byte for code, byte in enumerate(non_printable, 256)
        }

        ranks, merged = dict(char_to_byte), {}
        for rule in config["model"]["merges"]:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"each merge must make a new token of two older ones, but {rule!r} does not"
                )
            merged[ranks[left], ranks[right]] = ranks[left + right] = len(ranks)
        tokens = sorted(ranks, key=ranks.get)
        vocab = config["model"]["vocab"]
        merges = Merges(
            merged,
            [_NONE] * 256 + [right for _, right in merged],
            [len(token) for token in tokens],
        )

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab.keys() - special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        ids = np.array([vocab[token] for token in tokens], np.int32)
        return cls(merges, ids, token_bytes, special_ids, build_word_splitter())

    def encode(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add or replace ``token_ids``, the encoding of the full text. Special token strings map to their own ids.

        A null or empty text has no tokens. Rows are encoded independently and without a shuffle. Empty input returns
        no rows.
        """
        encoded = map_texts(
            lambda texts: self.encode_texts(texts),
            "array<int>",
            text_column,
            slice_bytes=BLOCK_BYTES,
        )
        return docs.withColumn("token_ids", encoded)

    def decode(self, df: DataFrame, *, ids_column: str = "token_ids") -> DataFrame:
        """Add or replace ``decoded``, the text decoded from the token ids, including special tokens.

        Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
        """
        decoded = map_slices(
            lambda ids: self.spell(ids),
            "binary",
            pc.list_value_length,
            1 << 18,
            col(ids_column),
        )
        return df.withColumn("decoded", make_valid_utf8(decoded.cast("string")))

    def round_trip(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Run the equivalent of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.spell(ids)], ["ids", "spelled"]
            )

        result_type = "struct<ids: array<int>, spelled: binary>"
        result = map_texts(
            encode_and_decode, result_type, text_column, slice_bytes=BLOCK_BYTES
        )
        columns = {
            "token_ids": col("token_ids.ids"),
            "decoded": col("token_ids.spelled").cast("string"),
        }
        return docs.withColumn("token_ids", result).withColumns(columns)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts into lists of token ids."""
        word_lists = (self._split(text or "") for text in texts.to_pylist())
        words = pa.concat_arrays(
            [pa.array([word_list], pa.list_(pa.string())) for word_list in word_lists]
        )
        indexed = pc.dictionary_encode(words.flatten())
        order = pc.sort_indices(indexed.dictionary).to_numpy()
        tokens, offsets = self.merges.encode(indexed.dictionary.take(order))

        special_encodings = pa.array(
            [[token_id] for token_id in self.special_ids.values()], pa.list_(pa.int32())
        )
        encodings = pa.concat_arrays(
            [to_list_array(offsets, self.ids[tokens]), special_encodings]
        )
        special = (
            pc.index_in(indexed.dictionary, pa.array(self.special_ids, pa.string()))
            .fill_null(_NONE)
            .to_numpy()
        )
        per_word = encodings.take(
            np.where(special == _NONE, np.argsort(order), len(order) + special)[
                indexed.indices
            ]
        )
        return to_list_array(
            per_word.offsets.to_numpy()[words.offsets], per_word.values
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists into bytes."""
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        is_known = (ids >= 0) & (ids < len(self.spellings))
        counts = run_sums(
            is_known,
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        return pc.binary_join(
            to_list_array(sizes_to_offsets(counts), self.spellings.take(ids[is_known])),
            b"",
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize a text into words, treating each special token as a separate word."""
        specials = sorted(
            (token for token in self.special_ids if token in text),
            key=len,
            reverse=True,
        )
        if not specials:
            return self.splitter.split(text)
        parts = re.split(f"({'|'.join(map(re.escape, specials))})", text)
        return [
            word
            for part in parts
            for word in ([part] if part in specials else self.splitter.split(part))
        ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, dropout or word marks"
        )
