"""High-recall generation of possibly overlapping candidate PII spans, and the features used to score them.

The patterns use possessive quantifiers and are anchored at the start of a character run to avoid backtracking and
recursion on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from readnext.functions.lists import let
from readnext.llm.pii.spans import matches

# Matches of these patterns are always treated as PII if they pass the validation for their kind.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?[:=] ?[\"']?"
_LONG_MIXED_TOKEN = r"(?<![\w-])(?=[a-z_-]*+[A-Z]?+[a-z_-]*+[A-Z0-9])[\w-]{20,}+"
_DIALLING_CODES = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])"
_OBFUSCATED_AT = r" ?[\[(](?i:at)[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?)"

# Matches of these patterns are only candidates, to be scored by the model.
LOOSE_PATTERNS = {
    "email": rf"(?<![\w.%+-])[\w.%+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"(?<![\w+])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
    "phone": rf"(?<![\w+.-]){_DIALLING_CODES}[0-9]{{2,4}}[ .-]?[0-9]{{2,5}}(?!\w)",
    "national_id": r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    "secret": rf"(?<=[:= \"'])(?<={_SECRET_NAME})[^\s\"']{{6,}}+|{_LONG_MIXED_TOKEN}",
}

KINDS = list(LOOSE_PATTERNS)

# Every match of the patterns above contains one of these, so the many texts without any skip the full regex scans.
_PREFILTER_PATTERN = r"[0-9@:=\[(_-]|[A-Za-z][A-Z]"

_FORMAT_COUNTS = (
    r"[0-9]",
    r"[A-Z]",
    r"[a-z]",
    r"[g-zG-Z]",
    r"[0-9]+",
    r" ",
    r"-",
    r"\.",
    r"[(+]",
    r":",
    r"/",
)
_FORMAT_TESTS = (
    r"^[3-6]",
    r"^0",
    r"^(19|20)[0-9]{2}\D|\D(19|20)[0-9]{2}$",
    r"^(AKIA|ASIA|gh[ops]_|sk[-_]|xox[bp]-)",
    r"^[$<{*]",
)
_CONTEXT_BEFORE = (
    r"(?i)\b(call|phone|tel|mobile|cell|fax|contact|reach)\b\D{0,20}$",
    r"(?i)\b(card|visa|mastercard|amex|paid|iban|account|transfer)\b\D{0,20}$",
    r"(?i)\b(ssn|social security|tax id|national id)\b\D{0,20}$",
    rf"{_SECRET_NAME}$|(?i:bearer) $",
    r"(?i)\b(order|invoice|isbn|tracking|serial|sku|part|total|ref)\b\D{0,12}$",
    r"(?i)\b(version|build|commit|checksum|sha[0-9]*|md5|timestamp)\b\D{0,12}$",
    r"[0-9][ .,:/-]$",
    r"[/#$€£]$",
)
_CONTEXT_AFTER = (
    r"^[.,:/-][0-9]",
    r"^ [0-9]",
    r"(?i)^ ?(km|kg|ms|bytes|units|people|euros|dollars)\b",
    r"^(/|\(|\.[a-z]{2,4}\b)",
)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in a text, each with its ``kind``, ``match`` and ``certain`` flag."""

    def find_pattern_spans(kind: str, pattern: str, is_strict: bool) -> Column:
        def to_candidate(match: Column) -> Column:
            is_certain = (
                _passes_check(kind, match["value"]) if is_strict else lit(False)
            )
            return struct(
                lit(kind).alias("kind"),
                is_certain.alias("certain"),
                match.alias("match"),
            )

        candidates = transform(matches(text, pattern), to_candidate)
        return (
            F.filter(candidates, lambda span: span["certain"])
            if is_strict
            else candidates
        )

    span_arrays = [
        find_pattern_spans(kind, pattern, patterns is STRICT_PATTERNS)
        for patterns in (STRICT_PATTERNS, LOOSE_PATTERNS)
        for kind, pattern in patterns.items()
    ]
    return when(text.rlike(_PREFILTER_PATTERN), concat(*span_arrays)).otherwise(array())


def kind_index(kind: Column) -> Column:
    """Return the zero-based index of ``kind`` in ``KINDS``."""
    return (array_position(lit(KINDS), kind) - 1).cast("int")


def features(span: Column) -> Column:
    """Build an integer feature vector from a candidate's kind, format and surrounding context."""
    value, before, after = (
        span["match"][name] for name in ("value", "before", "after")
    )
    feature_columns = [
        *(span["kind"] == kind for kind in KINDS),
        length(value),
        _is_valid_card_number(value),
        *(regexp_count(value, lit(pattern)) for pattern in _FORMAT_COUNTS),
        *(value.rlike(pattern) for pattern in _FORMAT_TESTS),
        *(before.rlike(pattern) for pattern in _CONTEXT_BEFORE),
        *(after.rlike(pattern) for pattern in _CONTEXT_AFTER),
    ]
    return array(*(column.cast("int") for column in feature_columns))


def _passes_check(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        )
    if kind == "phone":
        return regexp_count(value, lit("[0-9]")).between(9, 15)
    return _is_valid_card_number(value) if kind == "card" else lit(True)


def _is_valid_card_number(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits that pass the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            weighted = (F.ascii(substr(digits, -position, lit(1))) - ord("0")) * (
                2 - position % 2
            )
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(
            sequence(lit(1), length(digits)),
            lit(0),
            lambda acc, position: acc + luhn_term(position),
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(regexp_replace(value, "[^0-9]", ""), passes_luhn)
