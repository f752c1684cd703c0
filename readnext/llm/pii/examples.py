"""Synthetic training sentences for teams without labelled data: fake PII and hard negatives that resemble it.

In a template, ``#`` is a random digit, ``~`` a hexadecimal digit, ``^`` an uppercase letter, ``?`` a lowercase letter
and ``!`` an uppercase letter or digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    struct,
    substr,
    transform,
    xxhash64,
)

_ALPHABETS = {
    "#": string.digits,
    "~": string.hexdigits[:16],
    "^": string.ascii_uppercase,
    "?": string.ascii_lowercase,
    "!": string.ascii_uppercase + string.digits,
}

_NEUTRAL_PREFIXES = ["", "???? ?? ", "??? ?????, ", "?????? ???. ", "???? | "]
_REFERENCE_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "SKU ",
    "part ",
    "ref ",
    "build ",
]
_UNSEPARATED_CARDS = ["4" + "#" * 15, "5" + "#" * 15, "#" * 16]
_CARDS = [
    *_UNSEPARATED_CARDS,
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
]
_AMERICAN_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+# (###) ###-####",
]
_PHONES = [*_AMERICAN_PHONES, "+## ### ### ###", "0## #### ####", "0###/######"]
_OBFUSCATED_EMAILS = [
    "????.????? [at] ?????? [dot] com",
    "?????(at)????.org",
    "???## [AT] ?????.net",
]
_IBANS = [
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "FR## #### #### #### #### #### ###",
]
_TOKENS = ["~" * 32, "~" * 40, "!" * 24]
_CODES = [
    "978##########",
    "978-#-###-#####-#",
    "1############",
    "#########",
    "20##0#1#1#3#4#",
]
_DATES_AND_RANGES = [
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/19##",
    "19##-20##",
    "1#:3#:4#",
    "###-####",
]
_AMOUNTS = ["### ### ###", "##.###.###", "## ### ###", "#############"]
_NAMES = [
    "^" * 21,
    "^???????^????^??????????",
    "????-????-?????-20##-????",
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
]

# Each case is (PII kind, value templates, prefixes, suffixes). An empty kind marks a hard negative.
_CASES = [
    ("email", _OBFUSCATED_EMAILS, [*_NEUTRAL_PREFIXES, "contact "], [""]),
    (
        "ip",
        [
            "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "fe80::~~~~:~~~:~~~~:~~~~",
            "2001:db8::~~~~:~",
        ],
        _NEUTRAL_PREFIXES,
        [""],
    ),
    ("card", _CARDS, [*_NEUTRAL_PREFIXES, "card number ", "paid with Visa "], [""]),
    (
        "card",
        _UNSEPARATED_CARDS,
        [*_NEUTRAL_PREFIXES, "#### "],
        [" ##/##", " ###.##.#.##", ""],
    ),
    ("phone", _PHONES, [*_NEUTRAL_PREFIXES, "call ", "Tel: ", "fax "], [""]),
    ("phone", _AMERICAN_PHONES, _NEUTRAL_PREFIXES, [" ###.##.#.##", " ## ????"]),
    (
        "phone",
        ["###-####", "## ## ##", "### ### ###"],
        ["call me on ", "phone: ", "mobile "],
        [""],
    ),
    ("national_id", ["###-##-####"], [*_NEUTRAL_PREFIXES, "SSN "], [""]),
    (
        "national_id",
        ["#########", "### ## ####"],
        ["SSN: ", "social security number ", "tax ID "],
        [""],
    ),
    ("iban", _IBANS, [*_NEUTRAL_PREFIXES, "IBAN "], [""]),
    (
        "secret",
        [*_TOKENS, "~" * 18, "????##^?", "^???????#"],
        ["password=", "api_key: ", "secret = "],
        [""],
    ),
    ("secret", _TOKENS, ['token = "', '"apikey": "', "Bearer "], ['"']),
    (
        "secret",
        ["AKIA" + "!" * 16, "AKIA" + "^" * 16, "ghp_" + "!?" * 18, "sk-" + "?!" * 20],
        _NEUTRAL_PREFIXES,
        [""],
    ),
    (
        "",
        [
            *_CARDS,
            *_AMERICAN_PHONES[1:3],
            "#########",
            "###-##-####",
            "^^##############",
        ],
        _REFERENCE_PREFIXES,
        [""],
    ),
    ("", _CODES, [*_NEUTRAL_PREFIXES, "ISBN ", "timestamp "], [""]),
    ("", [*_DATES_AND_RANGES, "##.##.###", "##.#####"], _NEUTRAL_PREFIXES, [""]),
    (
        "",
        _AMOUNTS,
        ["total ", "$", *_NEUTRAL_PREFIXES],
        [" bytes", " people", " km", ""],
    ),
    (
        "",
        [
            "0.################",
            "3.#########",
            "## ## ## ## ## ##",
            "### ### #### ### ####",
        ],
        _NEUTRAL_PREFIXES,
        [""],
    ),
    (
        "",
        _TOKENS,
        ["commit ", "sha1: ", "checksum ", "https://????.org/", *_NEUTRAL_PREFIXES],
        ["", ".html"],
    ),
    ("", _NAMES, _NEUTRAL_PREFIXES, ["", "("]),
    (
        "",
        ["********", "${^^^^^^^^}", "<????????>", "???_????????()"],
        ["password=", "token: "],
        [""],
    ),
    ("", ["??????", "????????,"], ["the secret: ", "as a token: "], [" ????"]),
]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 4_000
) -> DataFrame:
    """Deterministically generate ``num_rows`` rows of ``text`` with ground-truth ``spans``."""
    case_schema = "struct<kind: string, formats: array<string>, before: array<string>, after: array<string>>"
    cases = array(*(struct(*map(lit, case)).cast(case_schema) for case in _CASES))
    case = col("case")
    parts = (
        spark.range(0, num_rows, numPartitions=4)
        .withColumn("case", cases[col("id") % len(_CASES)])
        .select(
            case["kind"].alias("kind"),
            *(
                _fill_template(_random_choice(case[name], name), name).alias(name)
                for name in ("formats", "before", "after")
            ),
            _fill_template(
                _random_choice(lit(["", ".", ", ??? ????", " ????? ??."]), "ending"),
                "ending",
            ).alias("ending"),
        )
    )
    start = length("before")
    end = length("before") + length("formats")
    spans = F.filter(
        array(struct("kind", start.alias("start"), end.alias("end"))),
        lambda span: span["kind"] != "",
    )
    return parts.select(
        concat("before", "formats", "after", "ending").alias("text"),
        spans.alias("spans"),
    )


def _random_int(upper_bound: Column, *salt: Column) -> Column:
    return pmod(xxhash64("id", *salt), upper_bound).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_random_int(size(options), lit(salt))]


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def fill_placeholder(char: Column, i: Column) -> Column:
        alphabet = coalesce(alphabets[char], char)
        return substr(
            alphabet,
            _random_int(greatest(length(alphabet), lit(1)), lit(salt), i) + 1,
            lit(1),
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")
