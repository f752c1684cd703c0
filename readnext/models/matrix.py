"""The distributed rating matrix and the iterative operation shared by SVD, NMF and k-means.

As in ALS, users and items are hashed into blocks, and the ratings are partitioned once, with routing tables.
A *panel* holds one short vector per item, partitioned by block. A *sweep* multiplies the matrix by a panel, applies a
step function to each user's row of the product, and multiplies the transposed matrix by the result. Only vectors are
shuffled between blocks, and each message includes the sender's partial Gram matrix. A *chain* of sweeps therefore needs
no round trips to the driver, which collects only the Gram matrices at the end.

A panel is stored as appended column groups. A chain shuffles and checkpoints only its *active* columns, while the
*frozen* columns stay in the checkpoints of earlier chains. Losing an executor means recomputing at most one chain.
A chain's shuffle files are freed when it ends, so disk usage does not grow with the length of a fit. A large chain also
takes intermediate checkpoints: it stores its active columns, frees its shuffle files and deletes the previous
intermediate checkpoint. The next sweep reads those columns from storage, avoiding a round trip through a relay block.

A rating is normally stored in its user's block, which receives the item vectors it needs. A skewed user's ratings are
stored in the item blocks instead, which send partial sums. This prevents task skew from crawlers and pinned articles.

A matrix may consist of independent submatrices (*parts*), each with its own blocks. One sweep updates all their models.
"""

from __future__ import annotations

import math
import pickle
import tempfile
from collections.abc import (
    Callable,
    Collection,
    Generator,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import or_
from typing import IO, Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from readnext import scratch
from readnext.numeric.arrow import group_batches_by_key, matrix_to_vectors
from readnext.numeric.blocks import pack, sum_packed_summaries, unpack_blocks
from readnext.numeric.dense import uniform_by_id
from readnext.numeric.sparse import SparseRows, steps
from readnext.operators.ranking import union_all
from readnext.operators.skew import SkewedKeys, hash_bucket, choose_task_count
from readnext.scratch import Workspace, lock_if_large, cached, settle, temporary
from readnext.session import run_concurrently, rebind_to_session, non_adaptive

# Transforms each row of a batch independently, preserving the row count.
RowStep = Callable[[np.ndarray], np.ndarray]
Result = TypeVar("Result")

MIN_BLOCK_CELLS = 40_000
# An item's vector is sent to every block with one of its ratings, so more blocks than memory requires only add shuffle I/O.
MAX_BLOCK_CELLS = 2_000_000
MAX_BLOCK_ITEMS = 40_000

_MESSAGE_SCHEMA = "home int, sender int, block binary"
_VECTORS_SCHEMA = "id bigint, vector array<double>, part int"
_DRIVER = -1
# Sentinel sender id that marks the next sweep's input columns in an intermediate checkpoint.
_SHOWN = -1
# Estimated bytes shuffled per sweep for each item and destination block.
_ROUTE_BYTES = 256
# Estimated bytes per item across a fit's panels.
_PANEL_BYTES = 4_096
# Approximate memory limit per task for buffering incoming or outgoing messages.
_HELD_MAIL_BYTES = 16 << 20


def unchanged(rows: np.ndarray) -> np.ndarray:
    """Return the rows unchanged (the identity step)."""
    return rows


class ItemPanel(NamedTuple):
    """One vector per item, computed by applying ``step`` to a block's ``stored`` columns, or to its ids if it has none."""

    stored: tuple[DataFrame, ...]
    step: RowStep = unchanged

    @classmethod
    def random(cls, columns: int, seed: int) -> ItemPanel:
        """Create a panel of uniform values in [0, 1) that depend only on the item id and the seed."""
        return cls((), lambda ids: uniform_by_id(ids, columns, seed))

    def then(self, step: RowStep) -> ItemPanel:
        """Apply ``step`` lazily. It runs when the panel is next read and triggers no job of its own."""
        previous_step = self.step
        return ItemPanel(self.stored, lambda rows: step(previous_step(rows)))

    def times(self, coefficients: np.ndarray) -> ItemPanel:
        """Right-multiply the panel by a small matrix."""
        return self.then(lambda rows: rows @ coefficients)

    def only(self, columns: slice) -> ItemPanel:
        """Select a slice of the panel's columns."""
        return self.then(lambda rows: rows[:, columns])

    def beside(self, stored_df: DataFrame, columns: int) -> ItemPanel:
        """Append a newly stored column group of width ``columns``."""
        step = self.step
        return ItemPanel(
            (*self.stored, stored_df),
            lambda rows: np.hstack([step(rows[:, :-columns]), rows[:, -columns:]]),
        )


class SweepGrams(NamedTuple):
    """The Gram matrices of a sweep's input item vectors (``shown``) and of its user vectors (``users``)."""

    shown: np.ndarray
    users: np.ndarray


class SweepChain(NamedTuple):
    """Consecutive ``sweeps`` over a panel's active columns ``X``, which follow its first ``resting`` (frozen) columns.

    Each sweep computes ``W = user_step(Gram matrix of X[:, shown], A @ X[:, shown])``, then replaces ``X`` with
    ``item_step(the chain's SweepGrams so far, X, A.T @ W)``. With ``rewrite``, the frozen columns are written again,
    which frees the checkpoints they were derived from.
    """

    panel: ItemPanel
    shown: slice
    user_step: Callable[[np.ndarray, np.ndarray], np.ndarray]
    item_step: Callable[[Sequence[SweepGrams], np.ndarray, np.ndarray], np.ndarray]
    sweeps: int
    resting: int = 0
    rewrite: bool = False

    @property
    def place(self) -> int:
        """The index of the stored column group that this chain writes."""
        return len(self.panel.stored) if self.resting and not self.rewrite else 0


class ChainResult(NamedTuple):
    """A chain's final ``panel`` and its ``gram``, plus each sweep's ``SweepGrams`` and Gram matrix of the updated ``X``."""

    panel: ItemPanel
    gram: np.ndarray
    sweeps: Sequence[SweepGrams]
    outcomes: Sequence[np.ndarray]


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix of ``cells``, partitioned into ``blocks`` user blocks followed by as many item blocks.

    ``parts`` maps each non-empty part to the ids of its user blocks.
    """

    cells: DataFrame
    items: int
    blocks: int
    parts: Mapping[int, range]
    user_side: DataFrame
    item_side: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMatrix:
        """Count materialised ``(user_id, item_id, rating)`` rows and partition them into blocks for sweeps.

        An optional integer column ``part`` assigns rows to parts (default 0). User-item pairs must be unique per part.
        """
        part_col = col("part") if "part" in ratings.columns else lit(0)
        spark = ratings.sparkSession
        cells = ratings.select(part_col.alias("part"), "user_id", "item_id", "rating")
        stats_df = cells.groupBy("part").agg(
            F.count("*"), count_distinct("item_id").alias("items")
        )
        sizes, skewed_users = run_concurrently(
            spark, stats_df.collect, lambda: SkewedKeys.of(cells, "user_id")
        )
        parts, blocks = {}, 0
        for part, count, items in sorted(sizes) or [(0, 0, 0)]:
            owned = max(
                choose_task_count(spark, count, MIN_BLOCK_CELLS, MAX_BLOCK_CELLS),
                math.ceil(items / MAX_BLOCK_ITEMS),
            )
            parts[part], blocks = range(blocks, blocks + owned), blocks + owned

        block_ranges = create_map(
            *(
                lit(value)
                for part, ids in parts.items()
                for value in (part, [ids.start, len(ids)])
            )
        )
        start = block_ranges[col("part")][0]
        length = block_ranges[col("part")][1]
        user, item = (
            struct(
                (offset + start + hash_bucket(length, key)).alias("block"),
                col(key).alias("id"),
            )
            for offset, key in ((0, "user_id"), (blocks, "item_id"))
        )
        owned = when(col("is_heavy"), item).otherwise(user)
        remote = when(col("is_heavy"), user).otherwise(item)
        assigned_df = skewed_users.flag(cells).select(
            owned["block"], owned["id"], remote["block"], remote["id"], "rating"
        )
        assigned_df = assigned_df.toDF("home", "id", "partner", "other", "rating")
        routes_df = (
            assigned_df.select("partner", "other", "home")
            .distinct()
            .toDF("home", "id", "partner")
        )

        def build_block(rows: pa.Table) -> pa.Table:
            part = next(
                part
                for part, ids in parts.items()
                if rows["home"][0].as_py() % blocks in ids
            )
            return pa.table(pack(_Block.of(rows, part))).append_column(
                "home", rows["home"][:1]
            )

        by_block = (
            union_all([assigned_df, routes_df])
            .repartitionById(2 * blocks, "home")
            .groupBy("home")
        )
        packed_df = settle(
            by_block.applyInArrow(
                lambda rows: build_block(rows), "block binary, home int"
            )
        )
        # Sweeps do not benefit from AQE, so disable it to avoid replanning a chain after every stage.
        packed_df, is_user = (
            rebind_to_session(packed_df, non_adaptive(spark)),
            col("home") < blocks,
        )
        sides = (
            packed_df.where(predicate).repartitionById(blocks, "home")
            for predicate in (is_user, ~is_user)
        )
        return cls(cells, sum(size["items"] for size in sizes), blocks, parts, *sides)

    def in_memory(self) -> AbstractContextManager:
        """Cache the user and item blocks on their executors for the duration of the context."""
        return cached(self.user_side, self.item_side)

    def sweep(self, chain: SweepChain) -> ChainResult:
        """Run a chain over part 0."""
        return self.sweep_parts({0: chain})[0]

    def sweep_parts(self, chains: Mapping[int, SweepChain]) -> dict[int, ChainResult]:
        """Run the given parts' chains together, each for as many sweeps as the longest. Other parts are skipped."""
        sweeps = max(chain.sweeps for chain in chains.values())
        panels = {part: chain.panel for part, chain in chains.items()}
        frozen = {
            part: chain.panel.only(slice(chain.resting))
            for part, chain in chains.items()
            if chain.resting
        }
        # Pickling the task code takes about as long as a small stage, so all stages share one copy.
        pickled_tasks = cloudpickle.dumps(_ChainTasks.of(self, chains))

        def build_stage(
            name: str, side: DataFrame, *message_dfs: DataFrame
        ) -> DataFrame:
            blocks_df = self._of_parts(side, chains)
            return self._visit(
                blocks_df,
                message_dfs,
                lambda *args: getattr(pickle.loads(pickled_tasks), name)(*args),
            )

        sweep_bytes = max(1, self.items * self.blocks * _ROUTE_BYTES)
        checkpoint_interval = min(
            sweeps, math.ceil(scratch.LARGE_SHUFFLE_BYTES / sweep_bytes)
        )
        shuffle_bytes = checkpoint_interval * sweep_bytes
        state = []
        is_input = col("sender") == _SHOWN
        with ExitStack() as checkpoints:
            user_msgs = build_stage(
                "answer",
                self.user_side,
                build_stage("begin", self.item_side, *self._stored(panels)),
            )
            for completed in range(1, sweeps):
                if completed % checkpoint_interval:
                    item_msgs, state = (
                        build_stage("carry_on", self.item_side, user_msgs, *state),
                        [],
                    )
                else:
                    checkpoint_df = build_stage(
                        "pause", self.item_side, user_msgs, *state
                    )
                    with checkpoints.pop_all():
                        saved = checkpoints.enter_context(
                            temporary(checkpoint_df, shuffle_bytes)
                        )
                    item_msgs, state = build_stage(
                        "resume", self.item_side, saved.where(is_input)
                    ), [saved.where(~is_input)]
                user_msgs = build_stage("answer", self.user_side, item_msgs)
            result = settle(
                build_stage(
                    "finish", self.item_side, user_msgs, *state, *self._stored(frozen)
                ),
                shuffle_bytes,
            )

        is_summary = col("home") == _DRIVER
        totals = iter(sum_packed_summaries(result.where(is_summary), self.blocks))
        stored = result.where(~is_summary)
        by_part = {}
        for part, chain in chains.items():
            (gram,), input_grams, user_grams, output_grams = (
                list(islice(totals, n)) for n in (1, sweeps, sweeps, sweeps)
            )
            panel = (
                frozen[part].beside(stored, len(output_grams[-1]))
                if chain.place
                else ItemPanel((stored,))
            )
            by_part[part] = ChainResult(
                panel,
                gram,
                list(map(SweepGrams, input_grams, user_grams)),
                output_grams,
            )
        return by_part

    def run(
        self, solvers: Mapping[int, Generator[SweepChain, ChainResult, Result]]
    ) -> dict[int, Result]:
        """Run one solver per part to completion, executing the chains they yield in shared sweeps.

        Stored columns are deleted once neither a solver's next chain nor its result references them. Large runs
        execute one at a time to limit the disk space used by their panels.
        """
        chain_results = dict.fromkeys(solvers)
        results = {}
        with lock_if_large(
            self.items * _PANEL_BYTES
        ), self.in_memory(), Workspace() as workspace:
            while chain_results:
                chains = {}
                for part, chain_result in chain_results.items():
                    try:
                        chains[part] = solvers[part].send(chain_result)
                    except StopIteration as stop:
                        results[part] = stop.value
                workspace.keep_only(chains, results)
                chain_results = self.sweep_parts(chains) if chains else {}
        return results

    def user_vectors(
        self, panels: ItemPanel | Mapping[int, ItemPanel], step: RowStep = unchanged
    ) -> DataFrame:
        """Return ``step(A @ panel)`` as ``(user_id, vector)`` rows, plus ``part`` if the panels are keyed by part."""
        if isinstance(panels, ItemPanel):
            return self.user_vectors({0: panels}, step).drop("part")

        def compute_vectors(block: _Block, messages: dict) -> Iterable[pa.Table]:
            return block.spell_out(step(block.receive(_deserialise_messages(messages))))

        users_df = self._visit(
            self._of_parts(self.user_side, panels),
            [self._sent(panels)],
            compute_vectors,
            _VECTORS_SCHEMA,
        )
        return rebind_to_session(
            users_df.withColumnRenamed("id", "user_id"), self.cells.sparkSession
        )

    def item_vectors(self, panels: ItemPanel | Mapping[int, ItemPanel]) -> DataFrame:
        """Return a panel as ``(item_id, vector)`` rows, plus ``part`` if the panels are keyed by part."""
        if isinstance(panels, ItemPanel):
            return self.item_vectors({0: panels}).drop("part")
        items_df = self._read(panels, _Block.spell_out, _VECTORS_SCHEMA)
        return rebind_to_session(
            items_df.withColumnRenamed("id", "item_id"), self.cells.sparkSession
        )

    def _of_parts(self, rows: DataFrame, parts: Collection[int]) -> DataFrame:
        predicates = (
            (col("home") % self.blocks).between(
                self.parts[part][0], self.parts[part][-1]
            )
            for part in parts
        )
        return (
            rows
            if len(parts) == len(self.parts)
            else rows.where(reduce(or_, predicates))
        )

    def _stored(self, panels: Mapping[int, ItemPanel]) -> list[DataFrame]:
        """Return the panels' stored rows. A DataFrame shared by several parts is read only once."""
        parts_by_df: dict[DataFrame, list[int]] = {}
        for part, panel in panels.items():
            for df in panel.stored:
                parts_by_df.setdefault(df, []).append(part)
        stored_dfs = [self._of_parts(df, parts) for df, parts in parts_by_df.items()]
        # If any block has messages, blocks without them are skipped, so send those a null placeholder.
        if stored_dfs and (
            unstored_parts := [
                part for part, panel in panels.items() if not panel.stored
            ]
        ):
            null_cols = lit(None).cast("int").alias("sender"), lit(None).cast(
                "binary"
            ).alias("block")
            stored_dfs.append(
                self._of_parts(self.item_side, unstored_parts).select(
                    "home", *null_cols
                )
            )
        return stored_dfs

    def _sent(self, panels: Mapping[int, ItemPanel]) -> DataFrame:
        return self._read(
            panels,
            lambda block, rows: (block.post([message]) for message in block.send(rows)),
        )

    def _read(
        self,
        panels: Mapping[int, ItemPanel],
        handler: Callable,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        step_by_part = {part: panel.step for part, panel in panels.items()}

        def read_block(block: _Block, messages: dict) -> Iterable[pa.Table]:
            return handler(block, step_by_part[block.part](block.take_stored(messages)))

        return self._visit(
            self._of_parts(self.item_side, panels),
            self._stored(panels),
            read_block,
            schema,
        )

    def _visit(
        self,
        side: DataFrame,
        messages: Sequence[DataFrame],
        func: Callable,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``func(block, messages by sender)`` to the blocks of one side. Only the messages are shuffled.

        A block's incoming and outgoing messages are far larger than its vectors, so a task never holds them all in memory.
        """
        if not messages:
            return side.mapInArrow(
                lambda batches: _to_record_batches(
                    func(block, {}) for block in unpack_blocks(batches)
                ),
                schema,
            )
        shuffled_df = (
            union_all(messages)
            .repartitionById(self.blocks, "home")
            .withColumnRenamed("block", "letter")
        )
        # Each task has one block, attached only to its first message. The id's low 33 bits are the row index in the partition.
        first_row_block = when(
            monotonically_increasing_id() % (1 << 33) == 0, col("block")
        ).alias("block")
        joined_df = (
            shuffled_df.hint("merge")
            .join(side, "home")
            .select("home", first_row_block, "sender", "letter")
        )
        return joined_df.mapInArrow(
            lambda batches: _dispatch_messages(batches, func), schema
        )


class _SpilledMessage(NamedTuple):
    """A reference to a serialised message in a spill file."""

    file: IO[bytes]
    start: int
    size: int

    def as_buffer(self) -> pa.Buffer:
        self.file.seek(self.start)
        return pa.py_buffer(self.file.read(self.size))


class _GramMessage(NamedTuple):
    """The output of ``_Block.letter`` for one destination, with the sender's partial Gram matrix."""

    vectors: np.ndarray | None
    sums: np.ndarray | None
    gram: np.ndarray
    parcel: Any

    @classmethod
    def read(
        cls, block: _Block, messages: dict
    ) -> tuple[np.ndarray, np.ndarray, dict[int, Any]]:
        """Return the block's matrix product, the summed Gram matrix, and the payloads by sender."""
        grams, payloads = [], {}

        def iter_messages() -> Iterator[tuple[int, _GramMessage]]:
            for sender, fields in _deserialise_messages(messages):
                message = cls(*fields)
                grams.append(message.gram)
                if message.parcel:
                    payloads[sender] = message.parcel
                yield sender, message

        return block.receive(iter_messages()), sum(grams), payloads


class _ChainTasks(NamedTuple):
    """The per-block message handlers for each stage of a chain.

    Tasks are stateless, so an item block sends its active columns and Gram history to a relay block, which returns them.
    After an intermediate checkpoint, this state is read from a message the block sent to itself instead.
    """

    chains: Mapping[int, SweepChain]
    places: Mapping[int, int]
    parts: Mapping[int, range]
    blocks: int

    @classmethod
    def of(cls, matrix: RatingMatrix, chains: Mapping[int, SweepChain]) -> _ChainTasks:
        picklable_chains = {
            part: chain._replace(panel=ItemPanel((), chain.panel.step))
            for part, chain in chains.items()
        }
        return cls(
            picklable_chains,
            {part: chain.place for part, chain in chains.items()},
            matrix.parts,
            matrix.blocks,
        )

    def begin(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        chain = self.chains[block.part]
        return self._show(
            block,
            chain.panel.step(block.take_stored(messages))[:, chain.resting :],
            [],
            [],
        )

    def answer(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        products, input_gram, payloads = _GramMessage.read(block, messages)
        user_vectors = self.chains[block.part].user_step(input_gram, products)
        reporter = min(messages)
        payloads = {
            dest: (*payload, input_gram, dest == reporter)
            for dest, payload in payloads.items()
        }
        return block.circulate_in_lots(
            user_vectors,
            [self.blocks + block_id for block_id in self.parts[block.part]],
            payloads,
        )

    def carry_on(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        return self._show(block, *self._step(block, messages)[:-1])

    def pause(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        rows, grams, output_grams, _ = self._step(block, messages)
        next_input = block.post(
            [(block.number, rows[:, self.chains[block.part].shown])], sender=_SHOWN
        )
        return [next_input, block.post([(block.number, (rows, grams, output_grams))])]

    def resume(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        return block.circulate_in_lots(
            _deserialise_message(messages[_SHOWN]),
            self.parts[block.part],
            {block.relay: (None, None, None)},
        )

    def finish(self, block: _Block, messages: dict) -> Iterable[pa.Table]:
        chain = self.chains[block.part]
        group_index = self.places[block.part]
        stored = block.take_stored(messages)
        rows, grams, output_grams, is_reporter = self._step(block, messages)
        panel = (
            np.hstack([chain.panel.step(stored)[:, : chain.resting], rows])
            if chain.resting
            else rows
        )
        # Every block already has the summed SweepGrams, so only one reports them to the driver to avoid double counting.
        partials = [
            panel.T @ panel,
            *(gram if is_reporter else 0 for side in zip(*grams) for gram in side),
            *output_grams,
        ]
        summary = tuple(
            gram if part == block.part else 0
            for part in self.chains
            for gram in partials
        )
        return [
            block.post(
                [(block.number, rows if group_index else panel), (_DRIVER, summary)],
                sender=~group_index,
            )
        ]

    def _show(
        self, block: _Block, rows: np.ndarray, grams: list, output_grams: list
    ) -> Iterable[pa.Table]:
        input_vectors = rows[:, self.chains[block.part].shown]
        return block.circulate_in_lots(
            input_vectors,
            self.parts[block.part],
            {block.relay: (rows, grams, output_grams)},
        )

    def _step(
        self, block: _Block, messages: dict
    ) -> tuple[np.ndarray, list, list, bool]:
        saved_state = messages.pop(block.number, None)
        products, user_gram, payloads = _GramMessage.read(block, messages)
        rows, grams, output_grams, input_gram, is_reporter = payloads.pop(block.relay)
        if saved_state is not None:
            rows, grams, output_grams = _deserialise_message(saved_state)
        grams = [*grams, (input_gram, user_gram)]
        rows = self.chains[block.part].item_step(
            [SweepGrams(*pair) for pair in grams], rows, products
        )
        return rows, grams, [*output_grams, rows.T @ rows], is_reporter


class _Block(NamedTuple):
    """A partition of users or items. Each rating is stored in a sparse tile, either here or in the partner block.

    ``tiles`` maps each partner to the local indices of a tile's rows and the tile itself, whose columns are the partner's
    ids. ``routes`` maps each partner to the local indices of the ids that form the columns of the partner's tile.
    """

    number: int
    part: int
    ids: np.ndarray
    tiles: dict[int, tuple[np.ndarray, SparseRows]]
    routes: dict[int, np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, part: int) -> _Block:
        block = cls(rows["home"][0].as_py(), part, np.unique(rows["id"]), {}, {})
        sorted_rows = rows.sort_by(
            [(name, "ascending") for name in ("partner", "id", "other")]
        )
        for group in group_batches_by_key(sorted_rows.to_batches(), "partner"):
            partner, cells = group["partner"][0].as_py(), group.drop_null()
            (ids, row), (partner_ids, column) = (
                np.unique(cells[name], return_inverse=True) for name in ("id", "other")
            )
            tile = SparseRows.from_cells(
                row, column, cells["rating"].to_numpy(), (len(ids), len(partner_ids))
            )
            block.tiles[partner] = np.searchsorted(block.ids, ids), tile
            block.routes[partner] = np.searchsorted(
                block.ids, group["id"].filter(group["other"].is_null())
            )
        return block

    @property
    def relay(self) -> int:
        """The partner block that passes this block's state back to it between stages."""
        return list(self.tiles)[self.number % len(self.tiles)]

    def letter(
        self, dest: int, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | tuple[None, None]:
        """Build a partner's message: the vectors its tile needs, and partial sums for its ids from the local tile."""
        if dest not in self.tiles:
            return None, None
        indices, tile = self.tiles[dest]
        return vectors[self.routes[dest]], (vectors[indices].T @ tile).T

    def send(self, vectors: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """Yield ``(partner, message)`` for each partner block."""
        return ((dest, self.letter(dest, vectors)) for dest in self.tiles)

    def receive(self, messages: Iterable[tuple[int, tuple]]) -> np.ndarray:
        """Return the rating-weighted sum of the other side's vectors for each local id."""
        product = None
        for partner, (vectors, partial_sums, *_) in messages:
            if partner in self.tiles:
                indices, tile = self.tiles[partner]
                product = (
                    np.zeros((len(self.ids), vectors.shape[1]))
                    if product is None
                    else product
                )
                product[indices] += tile @ vectors
                product[self.routes[partner]] += partial_sums
        return product

    def circulate(
        self,
        vectors: np.ndarray,
        destinations: Sequence[int],
        payloads: Mapping[int, Any],
    ) -> pa.Table:
        """Build a ``_GramMessage`` row for each destination block on the other side."""
        gram = vectors.T @ vectors
        return self.post(
            (dest, (*self.letter(dest, vectors), gram, payloads.get(dest)))
            for dest in destinations
        )

    def circulate_in_lots(
        self, vectors: np.ndarray, destinations: Sequence[int], payloads: Mapping
    ) -> Iterator[pa.Table]:
        """Call ``circulate`` lazily on batches of destinations to limit memory use."""
        batches = steps(len(destinations), _HELD_MAIL_BYTES // max(1, vectors.nbytes))
        return (
            self.circulate(vectors, destinations[batch], payloads) for batch in batches
        )

    def take_stored(self, messages: dict) -> np.ndarray:
        """Pop and concatenate the stored column groups (senders -1, -2, ...), or return the ids if there are none."""
        groups = [
            _deserialise_message(messages.pop(sender))
            for sender in sorted(messages, reverse=True)
            if sender < 0
        ]
        return np.hstack(groups) if groups else self.ids

    def spell_out(self, vectors: np.ndarray) -> list[pa.Table]:
        """Convert the vectors to one ``(id, vector, part)`` row per local id."""
        parts = np.full(len(vectors), self.part, "i4")
        return [
            pa.table(
                {"id": self.ids, "vector": matrix_to_vectors(vectors), "part": parts}
            )
        ]

    def post(
        self, messages: Iterable[tuple[int, Any]], sender: int | None = None
    ) -> pa.Table:
        """Serialise ``(destination, message)`` pairs into a table with one row per pair."""
        sender_col = pa.array([self.number if sender is None else sender], pa.int32())
        return pa.Table.from_batches(
            [
                pa.record_batch(
                    {
                        "home": pa.array([dest], pa.int32()),
                        "sender": sender_col,
                        "block": _serialise_message(message),
                    }
                )
                for dest, message in messages
            ]
        )


def _dispatch_messages(
    batches: Iterable[pa.RecordBatch], func: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the output of ``func(block, messages by sender)``. Large inputs spill to a task-local temporary file."""
    block, messages = None, {}
    with tempfile.SpooledTemporaryFile(_HELD_MAIL_BYTES) as spill_file:
        for batch in batches:
            block = block or next(unpack_blocks([batch]))
            if (batch["home"].to_numpy() != block.number).any():
                raise RuntimeError(
                    f"the task of block {block.number} was sent another block's mail"
                )
            for sender, message in zip(batch["sender"].to_pylist(), batch["letter"]):
                if message.is_valid:
                    messages[sender] = _SpilledMessage(
                        spill_file,
                        spill_file.tell(),
                        spill_file.write(message.as_buffer()),
                    )
        if block:
            yield from _to_record_batches([func(block, dict(sorted(messages.items())))])


def _to_record_batches(
    outputs: Iterable[Iterable[pa.Table]],
) -> Iterator[pa.RecordBatch]:
    return (
        batch for tables in outputs for table in tables for batch in table.to_batches()
    )


def _serialise_message(letter: Any) -> pa.Array:
    """Pickle a message into a single-element binary array without copying the pickled bytes."""
    pickled = pickle.dumps(letter, pickle.HIGHEST_PROTOCOL)
    offsets = np.array([0, len(pickled)], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(pickled)]
    )


def _deserialise_message(message: _SpilledMessage) -> Any:
    return pickle.loads(message.as_buffer())


def _deserialise_messages(
    messages: Mapping[int, _SpilledMessage],
) -> Iterator[tuple[int, Any]]:
    return (
        (sender, _deserialise_message(message)) for sender, message in messages.items()
    )
