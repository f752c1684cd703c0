"""Reference SQL for the exact queries, to run in DuckDB over views named after the site's tables.

The statements are written for clarity, not for scale, and the tests compare the Spark queries against them. Each file
in ``sql/`` defines the relation it is named after, and may select from the relations of other files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter
from importlib.resources import files

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def sql_definitions(names: Iterable[str]) -> dict[str, str]:
    """Return a self-contained SQL statement for each name that has a definition."""
    sql_by_name = load_relations()
    return {
        name: build_statement(name, sql_by_name)
        for name in names
        if name in sql_by_name
    }


def load_relations() -> dict[str, str]:
    """Load the SQL text of every defined relation, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in (files(__package__) / "sql").iterdir()
    }


def build_statement(name: str, sql_by_name: Mapping[str, str]) -> str:
    """Build a query for the named relation, with its transitive dependencies as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        relation = pending.pop()
        dependencies[relation] = sorted(
            sql_by_name.keys() & set(_RELATION.findall(sql_by_name[relation]))
        )
        pending += [
            dependency
            for dependency in dependencies[relation]
            if dependency not in dependencies
        ]
    ctes = (
        f"{relation} AS (\n{sql_by_name[relation]})"
        for relation in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
