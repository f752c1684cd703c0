"""Helpers for running plans and comparing their results against DuckDB."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from readnext.plans.catalog import all_plans
from readnext.plans.definitions import load_relations, build_statement
from readnext.session import map_concurrently
from readnext.sources.site import SCHEMAS, table_path


class PlanResults:
    """Results of plans run concurrently on one site. A failed plan's exception is re-raised on access."""

    def __init__(
        self, spark: SparkSession, site: str, plan_names: Iterable[str]
    ) -> None:
        def run_plan(name: str) -> pa.Table | Exception:
            try:
                return all_plans()[name](spark, site).toArrow()
            except Exception as exc:
                return exc

        self.site = site
        self._outcomes = map_concurrently(spark, run_plan, plan_names)

    def __getitem__(self, name: str) -> pa.Table:
        if isinstance(self._outcomes[name], Exception):
            raise self._outcomes[name]
        return self._outcomes[name]

    def rows(self, name: str) -> list[dict]:
        return self[name].to_pylist()


def to_ranked_lists(
    table: pa.Table, key: str = "user_id", value: str = "item_id"
) -> dict[int, list]:
    """Group values into one rank-ordered list per key. Ranks must be consecutive and start at 1."""
    ranked_lists = defaultdict(list)
    for row in table.sort_by("rank").to_pylist():
        ranked_lists[row[key]].append(row[value])
        assert row["rank"] == len(ranked_lists[row[key]])
    return ranked_lists


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement against a site's tables in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(
    data_dir: str, name: str, **replacements: tuple[str, str]
) -> pa.Table:
    """Run the SQL definition ``name`` on a site, after applying per-relation ``(old, new)`` text replacements."""
    sql_by_relation = load_relations()
    for relation, (old, new) in replacements.items():
        assert old in sql_by_relation[relation]
        sql_by_relation[relation] = sql_by_relation[relation].replace(old, new)
    return run_sql(data_dir, build_statement(name, sql_by_relation))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert [
        (field.name, _normalise_type_name(field.type)) for field in actual.schema
    ] == [(field.name, _normalise_type_name(field.type)) for field in expected.schema]
    assert len(actual) == len(expected)
    sort_cols = [
        field.name
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not _is_list(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if _is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            f"lengths of {name}",
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        mismatches = pc.not_equal(actual, expected)
        assert not pc.any(
            mismatches
        ).as_py(), f"{name}: {actual.filter(mismatches)[:3]} != {expected.filter(mismatches)[:3]}"


def _is_list(dtype: pa.DataType) -> bool:
    return pa.types.is_list(dtype) or pa.types.is_large_list(dtype)


def _normalise_type_name(dtype: pa.DataType) -> str:
    return (
        f"list of {_normalise_type_name(dtype.value_type)}"
        if _is_list(dtype)
        else str(dtype).removeprefix("large_")
    )
