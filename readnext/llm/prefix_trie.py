"""Prefix trie over conversations, used to find shared prefixes and the tokens a prefix cache would save.

Conversations are sorted by their turn sequences and range-partitioned into bounded *shards*. Each shard
dictionary-encodes its turns, builds a double-array trie, and traverses it to compute node statistics. Only nodes on
the boundary path between two shards are shared; their statistics are partial aggregates, which are merged globally.
A prefix common to a third of all conversations is therefore spread over a third of the shards.

To keep row and task sizes independent of conversation length, conversations are also split into *segments* at fixed
depths. Each segment starts with a fingerprint of all preceding turns and propagates its subtree totals to its ancestors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from readnext.functions.lists import integer_divide
from readnext.llm.double_array import DoubleArray
from readnext.llm.text import offsets_to_run_ids, concat_ranges
from readnext.numeric.arrow import to_list_array
from readnext.operators.ranking import with_row_number, union_all
from readnext.operators.skew import broadcast_if_small
from readnext.scratch import materialize

NODE_KEY = ["conv_id", "depth"]
SEGMENT_TURNS = 256
SHARD_SEGMENTS = 1_024

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A fork is any child other than its parent's first, so a subtree's leaf count is its fork count plus one.
_TOTAL_COLUMNS = ("n_children", "forks", "saved_tokens")
# Row kinds in a shard's output: a turn, a segment's leading fingerprint, or the end of a conversation.
_TURN, _START, _END = range(3)
_NUMERIC_COLUMNS = (
    "kind",
    *NODE_KEY,
    "parent_conv_id",
    "words",
    "n_convs",
    *_TOTAL_COLUMNS,
)
_SHARD_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _NUMERIC_COLUMNS),
        "shared binary",
        "shared_parent binary",
    ]
)
_DIGEST_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest member id.

    A node's members are the conversations that start with its prefix. ``nodes`` also has ``parent_conv_id``, null for
    the root; ``n_convs``, the member count; ``n_children``; ``n_leaves``, the subtree's leaf count; ``words``, the word
    count of its last turn; and ``saved_tokens``, the sum of ``(n_convs - 1) * words`` over the subtree. A subtree
    includes its root. ``ends`` maps each ``member`` to the node where it ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined ids of conversations ending there.

        The ids are sorted and serialised in parallel. SHA-256 is sequential, so a single task then streams each node's
        text in bounded chunks without buffering them.
        """
        key_schema = "conv_id bigint, depth bigint"
        chunks = self.ends.orderBy(*NODE_KEY, "member").mapInArrow(
            _serialise_members, f"{key_schema}, first bigint, text binary"
        )
        sorted_chunks = chunks.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, "first"
        )
        digests = sorted_chunks.mapInArrow(
            _digest_members, f"{key_schema}, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE_KEY, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def number_turns(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to ``(conv_id, depth, digest, words)``, with a 1-based depth.

    Turns are ordered by ``turn``, nulls first, with ties broken by role, then text; duplicate rows count as separate
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped, and other columns are
    ignored. The 128-bit digest covers the role and the full text. Texts are shuffled only to break ties.
    """
    content_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_key = ["conv_id", "turn"]
    rows = turns.select(
        col("conv_id").cast("bigint"), struct("turn").alias("turn"), *content_columns
    ).dropna(subset="conv_id")
    ties = materialize(rows.groupBy(*turn_key).count().where(col("count") > 1))
    digest = sha2(concat(octet_length("role"), lit(":"), "role", "text"), 256)
    hashed_turns = rows.join(
        broadcast_if_small(ties, 64 * ties.count()), turn_key, "left"
    ).select(
        *turn_key,
        when(
            col("count").isNotNull(),
            struct("role", "text", monotonically_increasing_id()),
        ).alias("tie"),
        unhex(substring(digest, 1, 32)).alias("digest"),
        regexp_count("text", lit(_WORD_PATTERN)).cast("bigint").alias("words"),
    )
    numbered_turns = with_row_number(
        materialize(hashed_turns), ["turn", "tie"], "depth", within=["conv_id"]
    )
    return materialize(numbered_turns.select(*NODE_KEY, "digest", "words"))


def build_prefix_trie(
    numbered_turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    segment_turns: int = SEGMENT_TURNS,
    shard_segments: int = SHARD_SEGMENTS,
) -> PrefixTrie:
    """Build the trie from ``number_turns`` output. The two size limits bound task size without affecting the result.

    Any ``conv_id`` in ``conversations`` that has no turns is a member of the root only. Identical conversations share
    all their nodes. With no conversations, the trie has no nodes, not even a root.
    """
    segments = materialize(
        _split_into_segments(numbered_turns, conversations, segment_turns)
    )
    is_continuation = col("start") > 0
    n_segments, n_continuations = segments.agg(
        count("*"), count_if(is_continuation)
    ).first()
    with_totals = segments.withColumns({name: lit(0) for name in _TOTAL_COLUMNS})
    if n_continuations:
        start_nodes = _build_trie_rows(
            with_totals.where(is_continuation), n_continuations, shard_segments
        ).where(col("kind") == _START)
        with_totals = materialize(
            _with_subtree_totals(segments, start_nodes, segment_turns)
        )
    rows = _build_trie_rows(with_totals, n_segments, shard_segments)

    is_node = (col("kind") == _TURN) | ((col("kind") == _START) & (col("depth") == 0))
    node_columns = (
        "parent_conv_id",
        "n_convs",
        "n_children",
        (col("forks") + 1).alias("n_leaves"),
        "words",
        "saved_tokens",
    )
    ends = (
        rows.where(col("kind") == _END)
        .select("parent_conv_id", "depth", "conv_id")
        .toDF(*NODE_KEY, "member")
    )
    return PrefixTrie(rows.where(is_node).select(*NODE_KEY, *node_columns), ends)


def _split_into_segments(
    numbered_turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return each segment's ``start`` depth, symbol ``path`` and ``words``. Only a conversation's last is partial."""
    depth = col("depth")
    dfs = [
        numbered_turns.withColumn(
            "start", integer_divide(depth - 1, segment_turns) * segment_turns
        ),
        numbered_turns.where(depth % segment_turns == 0).select(
            "conv_id", depth.alias("start")
        ),
    ]
    if conversations is not None:
        dfs.append(
            conversations.select(
                col("conv_id").cast("bigint"), lit(0).alias("start")
            ).dropna()
        )
    turns = sort_array(
        collect_list(when(depth.isNotNull(), struct("depth", "digest", "words")))
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hashes = (
        bit_xor(xxhash64(lit(salt), "start", "turns.digest")).over(preceding_window)
        for salt in range(2)
    )
    return (
        union_all(dfs)
        .groupBy("conv_id", "start")
        .agg(turns.alias("turns"))
        .select(
            "conv_id",
            "start",
            concat(
                array(concat_ws(":", *prefix_hashes).cast("binary")), "turns.digest"
            ).alias("path"),
            concat(array(lit(0)), "turns.words").alias("words"),
            (size("turns") < segment_turns).alias("is_last"),
        )
    )


def _with_subtree_totals(
    segments: DataFrame, start_nodes: DataFrame, segment_turns: int
) -> DataFrame:
    """Attribute each deeper subtree's totals to its smallest member, which also belongs to all of its ancestors."""
    child_totals = start_nodes.select(
        "conv_id", (col("depth") - segment_turns).alias("start"), *_TOTAL_COLUMNS
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("start"))
    joined = segments.join(child_totals, ["conv_id", "start"], "left").fillna(
        0, list(_TOTAL_COLUMNS)
    )
    return joined.withColumns(
        {name: F.sum(name).over(reverse_window) for name in ("forks", "saved_tokens")}
    )


def _build_trie_rows(
    segments: DataFrame, n_segments: int, max_shard_size: int
) -> DataFrame:
    """Shard the segments, compute each shard's trie rows, and merge the nodes shared between shards."""
    shard_size = max(
        1,
        min(
            max_shard_size,
            math.ceil(
                n_segments
                / int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            ),
        ),
    )
    primary_shard = integer_divide(col("place") - 1, shard_size)
    # Each shard also receives the segment just before its range, to identify nodes already counted by earlier shards.
    shard_ids = explode(
        sequence(primary_shard, integer_divide(col("place"), shard_size))
    )
    sharded = with_row_number(segments, ["path", "conv_id"], "place").withColumn(
        "shard", shard_ids
    )
    by_shard = sharded.withColumn("is_own", col("shard") == primary_shard).groupBy(
        "shard"
    )
    rows = materialize(
        by_shard.applyInArrow(lambda shard: _traverse_shard(shard), _SHARD_SCHEMA)
    )

    sums = (F.sum(name).alias(name) for name in ("n_convs", *_TOTAL_COLUMNS))
    partials = rows.where(col("shared").isNotNull()).groupBy(
        "shared", "shared_parent", "kind", "depth", "words"
    )
    shared_nodes = materialize(partials.agg(F.min("conv_id").alias("conv_id"), *sums))
    parents = shared_nodes.select("shared", "conv_id").toDF(
        "shared_parent", "parent_conv_id"
    )
    merged = union_all([rows.where(col("shared").isNull()), shared_nodes])
    reparented = merged.drop("parent_conv_id").join(
        broadcast_if_small(parents, 64 * shared_nodes.count()), "shared_parent"
    )
    return union_all([merged.where(col("shared_parent").isNull()), reparented])


def _traverse_shard(shard: pa.Table) -> pa.Table:
    """Return one row per node reached by the shard's own segments, plus a child row for each conversation end."""
    shard = shard.sort_by("place")
    paths = shard["path"].combine_chunks()
    conv_ids = shard["conv_id"].to_numpy()
    is_own = shard["is_own"].to_numpy()
    symbols = pc.dictionary_encode(paths.flatten()).indices.to_numpy()
    offsets = paths.offsets.to_numpy()
    trie = DoubleArray.of(symbols, offsets)
    states = trie.walk(symbols, offsets)
    segment_ids = offsets_to_run_ids(offsets)
    n_states = len(trie.check)
    own_mask = is_own[segment_ids]
    last_states = states[offsets[1:] - 1]
    nodes = trie.nodes

    def scatter_by_state(values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_states, np.int64)
        result[states] = values
        return result

    levels = scatter_by_state(concat_ranges(0, np.diff(offsets)))
    words = scatter_by_state(pc.list_flatten(shard["words"]).to_numpy())
    n_convs = np.bincount(states[own_mask], minlength=n_states)
    is_new = np.bincount(states[~own_mask], minlength=n_states) == 0
    min_conv_ids = np.full(n_states, conv_ids.max())
    np.minimum.at(min_conv_ids, states[own_mask], conv_ids[segment_ids[own_mask]])
    totals = np.column_stack(
        [
            np.bincount(trie.check[nodes[is_new[nodes]]], minlength=n_states),
            np.maximum(np.bincount(trie.check[nodes], minlength=n_states) - 1, 0),
            (n_convs - is_new) * words,
        ]
    )
    np.add.at(
        totals,
        last_states[is_own],
        np.column_stack([shard[name] for name in _TOTAL_COLUMNS])[is_own],
    )
    totals[:, 1:] = trie.subtree_sums(totals[:, 1:], levels)

    visited = nodes[n_convs[nodes] > 0]
    final_segments = np.flatnonzero(is_own & shard["is_last"].to_numpy())
    row_states = np.r_[visited, last_states[final_segments]]
    parents = np.r_[trie.check[visited], last_states[final_segments]]
    kinds = np.r_[
        np.where(levels[visited] == 0, _START, _TURN),
        np.full(len(final_segments), _END),
    ]
    boundary_hashes = _hash_boundary_prefixes(paths, states, n_states)
    return pa.table(
        {
            "kind": kinds,
            "conv_id": np.r_[min_conv_ids[visited], conv_ids[final_segments]],
            "depth": (
                levels + scatter_by_state(shard["start"].to_numpy()[segment_ids])
            )[row_states],
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=kinds == _START),
            "words": words[row_states],
            "n_convs": n_convs[row_states],
            **dict(zip(_TOTAL_COLUMNS, totals[row_states].T)),
            "shared": pa.array(
                boundary_hashes[row_states], pa.binary(), mask=kinds == _END
            ),
            "shared_parent": pa.array(boundary_hashes[parents], pa.binary()),
        }
    )


def _hash_boundary_prefixes(
    paths: pa.Array, states: np.ndarray, n_states: int
) -> np.ndarray:
    """Hash the prefix of each state on the first and last paths, giving a key that identifies it across shards."""
    hashes = np.full(n_states, None)
    for row in (0, len(paths) - 1):
        prefix_hashes = accumulate(
            paths[row].as_py(),
            lambda acc, symbol: blake2b(acc + symbol, digest_size=16).digest(),
        )
        for state, prefix_hash in zip(
            states[paths.offsets[row].as_py() :], prefix_hashes
        ):
            hashes[state] = prefix_hash
    return hashes


def _serialise_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_keys = np.column_stack([batch[name] for name in NODE_KEY])
        group_starts = np.flatnonzero(
            np.r_[True, (node_keys[1:] != node_keys[:-1]).any(axis=1)]
        )
        texts = pc.binary_join(
            to_list_array(
                np.r_[group_starts, len(batch)], batch["member"].cast(pa.string())
            ),
            ",",
        )
        yield pa.record_batch(
            [*batch.take(group_starts).columns, texts.cast(pa.binary())],
            [*NODE_KEY, "first", "text"],
        )


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for node_key, node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            digest = sha256(next(node_chunks)[-1])
            for *_, text in node_chunks:
                digest.update(b"," + text)
            yield *node_key, digest.hexdigest()

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGEST_BATCH_SIZE)):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows))), [*NODE_KEY, "ends_sha256"]
        )
