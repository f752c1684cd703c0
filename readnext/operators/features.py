"""Event feature vectors built from the event context, the article and the user profile.

The blocks of a vector are, in order: time bucket, article TF-IDF, user profile, agent family, region and country.
A profile has thousands of values and is identical across a user's events, so the vectors are kept factorised:
events reference articles and profiles by key, and each of those is stored once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    octet_length,
    zeroifnull,
)

from readnext.functions.events import (
    TIME_BUCKETS,
    agent_family,
    fill_unknown_category,
    time_bucket,
)
from readnext.functions.vectors import concat_sparse, one_hot, explode_sparse
from readnext.operators.ranking import with_row_number
from readnext.operators.skew import broadcast_if_small, hash_bucket
from readnext.scratch import materialize

NUM_SHARDS = 4
# Context features whose categories come from the data, in block order.
OPEN_VOCABULARY_FEATURES = ("agent", "region", "country")
INDICATOR_SLOTS = [f"{feature}_slot" for feature in ("time", *OPEN_VOCABULARY_FEATURES)]

_EVENT_COLUMNS = ["seq", "shard", "strength", "user_id", "item_id", *INDICATOR_SLOTS]
_SHARED_SHARD = 0


def context_categories() -> dict[str, Column]:
    """Map each context feature to a string expression for the event's category."""
    return {
        "time": time_bucket(col("ts")).cast("string"),
        "agent": fill_unknown_category(agent_family(col("user_agent"))),
        "region": fill_unknown_category(col("user_region")),
        "country": fill_unknown_category(col("user_country")),
    }


def build_category_index(events: DataFrame) -> DataFrame:
    """Return ``(feature, category, slot, events)`` for the observed categories, indexed from 0 within each feature."""
    category_map = create_map(
        *(
            expr
            for name, value in context_categories().items()
            for expr in (lit(name), value)
        )
    )
    categories = events.select(explode(category_map).alias("feature", "category"))
    counts = categories.groupBy("feature", "category").agg(F.count("*").alias("events"))
    indexed = with_row_number(counts, ["category"], "slot", within=["feature"])
    return indexed.select(
        "feature", "category", (col("slot") - 1).cast("int").alias("slot"), "events"
    )


@dataclass(frozen=True)
class EventFeatures:
    """Labelled feature vectors with ``width`` dimensions and a vocabulary size of ``terms``.

    ``events`` holds ``seq``, ``shard``, the label ``strength``, the join keys for ``articles`` and ``profiles``, and the
    indices of the four one-hot features in the full vector.
    """

    events: DataFrame
    articles: DataFrame
    profiles: DataFrame
    terms: int
    width: int

    @classmethod
    def build(
        cls,
        events: DataFrame,
        category_index: DataFrame,
        articles: DataFrame,
        profiles: DataFrame,
        vocab_size: int,
    ) -> EventFeatures:
        """Build features for events with both an article and a profile, using ``build_category_index`` output."""
        index_stats = (
            category_index.groupBy("feature")
            .agg(F.count("*"), F.sum(octet_length("category") + 64))
            .collect()
        )
        cardinalities = {feature: count for feature, count, _ in index_stats}
        index_bytes = sum(num_bytes for _, _, num_bytes in index_stats)
        *offsets, width = accumulate(
            (cardinalities.get(name, 0) for name in OPEN_VOCABULARY_FEATURES),
            initial=TIME_BUCKETS + 2 * vocab_size,
        )

        encoded = events.withColumns(
            {
                **context_categories(),
                "time_slot": time_bucket(col("ts")),
                "shard": hash_bucket(NUM_SHARDS, "seq") + 1,
            }
        )
        for feature, offset in zip(OPEN_VOCABULARY_FEATURES, offsets):
            slot_lookup = category_index.where(col("feature") == feature).select(
                col("category").alias(feature),
                (col("slot") + offset).alias(f"{feature}_slot"),
            )
            encoded = encoded.join(
                broadcast_if_small(slot_lookup, index_bytes), feature
            )
        matched = encoded.join(articles, "item_id", "left_semi").join(
            profiles, "user_id", "left_semi"
        )
        return cls(
            matched.select(*_EVENT_COLUMNS), articles, profiles, vocab_size, width
        )

    @classmethod
    def from_table(cls, table: DataFrame, shard: int | None = None) -> EventFeatures:
        """Load features stored by ``to_table``. If ``shard`` is given, the other event shards are not scanned."""

        def filter_part(name: str) -> DataFrame:
            return table.where(col("part") == name)

        events = (
            filter_part("events")
            if shard is None
            else filter_part("events").where(col("shard") == shard)
        )
        vocab_size, width = events.select("terms", "width").first() or (0, 0)
        articles = filter_part("articles").select("item_id", "vector")
        profiles = filter_part("profiles").select("user_id", "vector")
        return cls(
            events.select(*_EVENT_COLUMNS), articles, profiles, vocab_size, width
        )

    def to_table(self) -> DataFrame:
        """Union events, articles and profiles into one table for a single write partitioned by ``part`` and ``shard``."""
        metadata_cols = {"terms": lit(self.terms), "width": lit(self.width)}
        table = self.events.withColumns({"part": lit("events"), **metadata_cols})
        for name, vectors in (("articles", self.articles), ("profiles", self.profiles)):
            shared_vectors = vectors.withColumns(
                {"part": lit(name), "shard": lit(_SHARED_SHARD)}
            )
            table = table.unionByName(shared_vectors, allowMissingColumns=True)
        return table

    @property
    def article_start(self) -> int:
        return TIME_BUCKETS

    @property
    def profile_start(self) -> int:
        return TIME_BUCKETS + self.terms

    def vectors(self) -> DataFrame:
        """Return ``(seq, shard, strength, width, vector)`` with each event's fully assembled sparse vector."""
        time_block, *context_blocks = (
            (one_hot(col(name)), 0) for name in INDICATOR_SLOTS
        )
        content_blocks = (
            (col("article"), self.article_start),
            (col("profile"), self.profile_start),
        )
        joined = self.events.join(
            self.articles.withColumnRenamed("vector", "article"), "item_id"
        ).join(self.profiles.withColumnRenamed("vector", "profile"), "user_id")
        return joined.select(
            *self._header(),
            concat_sparse(time_block, *content_blocks, *context_blocks).alias("vector"),
        )

    def fingerprints(self) -> DataFrame:
        """Return ``(seq, shard, strength, width, nonzeros, checksum)`` to verify an export without assembling vectors.

        The checksum is the sum of each value times its 1-based index. It is computed once per block.
        """

        def summarise_block(vectors: DataFrame, offset: int, prefix: str) -> DataFrame:
            key_col = vectors.columns[0]
            totals = (
                vectors.select(key_col, explode_sparse(col("vector")))
                .groupBy(key_col)
                .agg(
                    F.count("slot").cast("int").alias(f"{prefix}_nonzeros"),
                    zeroifnull(F.sum((col("slot") + offset + 1) * col("weight"))).alias(
                        f"{prefix}_checksum"
                    ),
                )
            )
            return materialize(totals)

        joined = self.events.join(
            summarise_block(self.articles, self.article_start, "article"), "item_id"
        ).join(summarise_block(self.profiles, self.profile_start, "profile"), "user_id")
        nonzeros = (
            col("article_nonzeros") + col("profile_nonzeros") + len(INDICATOR_SLOTS)
        )
        indicator_checksum = sum(col(name) + 1 for name in INDICATOR_SLOTS)
        checksum = (
            indicator_checksum + col("article_checksum") + col("profile_checksum")
        )
        return joined.select(
            *self._header(), nonzeros.alias("nonzeros"), checksum.alias("checksum")
        )

    def _header(self) -> list[Column | str]:
        return ["seq", "shard", "strength", lit(self.width).alias("width")]
