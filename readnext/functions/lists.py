"""Column expressions for ranked lists.

A list is either an array of item ids or an array of *entries* (structs with an ``item_id`` field), ordered best first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    call_function,
    coalesce,
    concat,
    element_at,
    lit,
    size,
    struct,
    transform,
    when,
)

TOTAL_WEIGHT = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def coalesce_to_empty(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(items, array())


def deduplicate_items(items: Column, limit: int | None = None) -> Column:
    """Remove nulls and duplicates, optionally truncating to ``limit`` items. A null list is treated as empty."""
    distinct = array_distinct(array_compact(coalesce_to_empty(items)))
    return distinct if limit is None else F.slice(distinct, 1, limit)


def common_items(*lists: Column) -> Column:
    """Return the intersection of all lists, in the order of the first."""
    return reduce(array_intersect, lists)


def take_weighted_share(items: Column, weight: Column | int) -> Column:
    """Return the first ``weight`` tenths of the list, rounded up."""
    return F.slice(
        items,
        1,
        integer_divide(size(items) * weight + TOTAL_WEIGHT - 1, TOTAL_WEIGHT).cast(
            "int"
        ),
    )


def with_tier(items: Column, tier: str) -> Column:
    """Convert item ids to entries tagged with their source tier."""
    return transform(
        items, lambda item: struct(item.alias("item_id"), lit(tier).alias("tier"))
    )


def merge_tiers(tiers: Mapping[str, Column], limit: int) -> Column:
    """Concatenate id lists in tier order, skipping items seen in an earlier tier, and keep up to ``limit`` entries."""
    seen, parts = array().cast("array<bigint>"), []
    for name, items in tiers.items():
        parts.append(with_tier(array_except(items, seen), name))
        seen = concat(seen, items)
    return F.slice(concat(*parts), 1, limit)


def deduplicate_by_item(entries: Column, limit: int) -> Column:
    """Keep the first entry per item, up to ``limit``. ``entries`` is evaluated repeatedly, so pass a plain column."""
    ids = entries["item_id"]
    top_ids = F.slice(array_distinct(ids), 1, limit)

    def look_up(bound_ids: Column) -> Column:
        return transform(
            top_ids,
            lambda item: element_at(
                entries, array_position(bound_ids, item).cast("int")
            ),
        )

    return when(
        top_ids == F.slice(ids, 1, limit), F.slice(entries, 1, limit)
    ).otherwise(let(ids, look_up))
