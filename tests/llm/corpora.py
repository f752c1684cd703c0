"""Synthetic texts and tables for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readnext.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12345 ...",
    "a\0b \u00a0 c\u2028d",
    "𝔘𝔫𝔦 😀 é İß",
    "\ufeffmarked",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, words: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate reproducible random text. Different seeds are very unlikely to produce the same words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, by: object = "edit") -> str:
    """Replace the word at each given position with ``by`` followed by its index."""
    return " ".join(
        f"{by}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, rows: Sequence[tuple], schema: str = "doc_id bigint, text string"):
    return spark.createDataFrame(arrow_table(list(rows), schema))


def write_corpus(corpus_dir, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
