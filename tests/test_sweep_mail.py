"""Tests for how tasks process messages during a matrix sweep."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import explode, lit

from readnext.models import matrix as matrix_module
from readnext.models.matrix import (
    SweepChain,
    ItemPanel,
    RatingMatrix,
    _Block,
    _GramMessage,
)
from readnext.numeric.blocks import pack
from tests.test_factor_models import STEPS, cells, make_clustered_ratings


def test_task_does_not_buffer_all_messages_in_memory(monkeypatch):
    num_partners = 80
    vectors = np.random.default_rng(6).random((500, 32))
    monkeypatch.setattr(matrix_module, "_HELD_MAIL_BYTES", vectors.nbytes)
    partner_ids, ids = np.divmod(np.arange(num_partners * 500), 500)
    routes = {
        "partner": partner_ids,
        "id": ids,
        "other": pa.nulls(len(ids), pa.int64()),
    }
    ratings = {
        "partner": partner_ids,
        "id": ids,
        "other": ids,
        "rating": np.ones(len(ids)),
    }
    rows = pa.concat_tables(
        [pa.table(routes), pa.table(ratings)], promote_options="default"
    )
    block = _Block.of(rows.append_column("home", pa.array([0] * len(rows))), part=0)
    serialized_block = pack(block)["block"]

    def generate_input_batches():
        for messages in block.circulate_in_lots(vectors, range(num_partners), {}):
            sender = messages["home"].chunk(0)
            payload = messages["block"].chunk(0)
            yield pa.record_batch(
                {
                    "home": [0],
                    "block": serialized_block,
                    "sender": sender,
                    "letter": payload,
                }
            )

    def handle_messages(local_block, messages):
        products = _GramMessage.read(local_block, messages)[0]
        np.testing.assert_allclose(products, 2 * num_partners * vectors)
        return local_block.circulate_in_lots(products, range(num_partners), {})

    tracemalloc.start()
    try:
        output_sizes = [
            batch.nbytes
            for batch in matrix_module._dispatch_messages(
                generate_input_batches(), handle_messages
            )
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(output_sizes) == num_partners
    assert peak_bytes < sum(output_sizes) / 4


def test_visit_shuffles_only_messages_and_streams_them(spark, monkeypatch):
    monkeypatch.setattr(matrix_module, "MIN_BLOCK_CELLS", 1)
    matrix = RatingMatrix.of(spark.createDataFrame(cells(make_clustered_ratings(4, 3))))
    assert matrix.blocks > 1
    with matrix.in_memory():
        responses_df = matrix._visit(
            matrix.user_side, [matrix._sent({0: ItemPanel.random(2, 0)})], lambda *_: []
        )
        plan = responses_df._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan
    assert "GroupsInArrow" not in plan


def test_item_vectors_includes_parts_with_and_without_stored_columns(spark):
    ratings_df = spark.createDataFrame(cells(make_clustered_ratings(4, 3))).withColumn(
        "part", explode(lit([0, 1]))
    )
    matrix = RatingMatrix.of(ratings_df)
    initial_panel = ItemPanel.random(2, 0)
    sweep_result = matrix.sweep(
        SweepChain(initial_panel, slice(None), *STEPS, sweeps=1)
    )
    item_counts = (
        matrix.item_vectors({0: sweep_result.panel, 1: initial_panel})
        .groupBy("part")
        .count()
        .collect()
    )
    assert dict(item_counts) == {0: matrix.items // 2, 1: matrix.items // 2}
