"""Column expressions for the strength and context features of individual events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_from_unix_date,
    floor,
    lit,
    log2,
    pmod,
    substring_index,
    try_element_at,
)

from readnext.functions.lists import integer_divide

# Implicit feedback weight of each event type.
EVENT_STRENGTHS = {
    "VIEW": 1,
    "LIKE": 2,
    "BOOKMARK": 3,
    "FOLLOW": 4,
    "COMMENT CREATED": 5,
}

UNKNOWN_CATEGORY = "0"
TIME_BUCKETS = 10
TIME_BUCKET_SECONDS = 1_000_000
DAY_SECONDS = 86_400


def event_strength(
    event_type: Column, strengths: Mapping[str, int] = EVENT_STRENGTHS
) -> Column:
    """Return the strength of an event type, or null if the type is unknown."""
    strength_map = create_map(
        *(lit(part) for entry in strengths.items() for part in entry)
    )
    return try_element_at(strength_map, event_type)


def smoothed_rating(strength: Column) -> Column:
    """Return ``log2(1 + strength)``, which gives repeated actions diminishing weight."""
    return log2(1 + strength)


def time_bucket(ts: Column) -> Column:
    """Assign a timestamp to one of ten cyclic buckets of about 11.6 days each."""
    return integer_divide(
        pmod(ts, lit(TIME_BUCKETS * TIME_BUCKET_SECONDS)), TIME_BUCKET_SECONDS
    ).cast("int")


def utc_day(ts: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(ts / DAY_SECONDS).cast("int"))


def agent_family(user_agent: Column) -> Column:
    """Return the part of a user agent before the first space."""
    return substring_index(user_agent, " ", 1)


def fill_unknown_category(category: Column) -> Column:
    """Replace a null category with ``UNKNOWN_CATEGORY``."""
    return coalesce(category, lit(UNKNOWN_CATEGORY))
