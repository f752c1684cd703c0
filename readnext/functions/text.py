"""Column expressions for tokenizing text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, lower, regexp_extract_all

# Unicode letters and numbers, and the underscore. Java's \w would match ASCII only.
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def concat_text_fields(*fields: Column | str) -> Column:
    """Join the fields with spaces, skipping nulls."""
    return concat_ws(" ", *fields)


def tokenize(text: Column, min_length: int = 1) -> Column:
    """Extract lowercase tokens of at least ``min_length`` word characters."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove the tokens in ``stop_words``, preserving order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(sorted(stop_words)))
        if stop_words
        else tokens
    )
