"""Builders for small test site datasets. All data is synthetic, including the malformed CSV."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from readnext.functions.events import EVENT_STRENGTHS
from readnext.sources.site import SCHEMAS, table_path

EVENT_HEADER = (
    "timestamp,eventType,contentId,personId,sessionId,userAgent,userRegion,userCountry"
)
ARTICLE_HEADER = (
    "timestamp,eventType,contentId,authorPersonId,authorSessionId,url,title,text,lang"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "float": pa.float32(),
}
_EXTREME_IDS = [-(2**63), 2**63 - 1, 2**53 + 1, 2**53 + 2, 0, -1]
_WORDS = [
    f"{stem}{suffix}"
    for stem in ("bra", "clo", "dré", "fu", "Gi", "ção")
    for suffix in "lmnpqrst"
]
_EDGE_CASE_WORDS = [
    *"the THE uma a it's 42 x_y".split(),
    "e\N{COMBINING ACUTE ACCENT}cole",
    "no\N{NO-BREAK SPACE}break",
    "\U00020000\U00020001",
    "\\",
    "\n",
]


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named site table's schema."""
    fields = []
    for column, is_array, type_name in re.findall(
        r"(\w+) (array<)?(\w+)", SCHEMAS[table_name]
    ):
        fields.append(
            (
                column,
                (
                    pa.list_(_ARROW_TYPES[type_name])
                    if is_array
                    else _ARROW_TYPES[type_name]
                ),
            )
        )
    schema = pa.schema(fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_site(site_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every site table as Parquet and return the site path. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(site_dir), table_name),
        )
    return str(site_dir)


def make_event_row(
    seq, user_id, item_id, kind="VIEW", ts=0, region=None, country=None, user_agent=None
) -> tuple:
    """Build an event log row."""
    return (seq, ts, kind, item_id, user_id, 1, user_agent, region, country)


def make_article_row(
    seq, item_id, body, lang="en", title=None, url=None, kind="CONTENT SHARED"
) -> tuple:
    """Build an article log row."""
    return (seq, -seq, kind, item_id, 1, 1, url, title, body, lang)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build site tables with nulls, duplicates, ties and extreme IDs.

    The event log is skewed: one user and one item each account for a third or more of it.
    """
    rng = random.Random(7)
    user_ids = _EXTREME_IDS + [rng.getrandbits(64) - 2**63 for _ in range(44)]
    item_ids = _EXTREME_IDS + [rng.getrandbits(64) - 2**63 for _ in range(144)]
    stop_words = [
        ("en", "the"),
        ("en", "the"),
        ("en", "a"),
        ("en", "it's"),
        ("pt", "uma"),
        ("pt", "a"),
        ("es", "bral"),
    ]
    vectors = [
        (word.lower(), [rng.gauss(0, 1) for _ in range(5)])
        for word in [*_WORDS[3:], "the", "uma"]
    ]
    return {
        "interactions": _generate_interactions(rng, user_ids, item_ids),
        "articles": _articles(rng, item_ids),
        "interaction_lines": _generate_interaction_lines(rng, user_ids, item_ids),
        "article_files": _generate_article_files(item_ids),
        "stop_words": stop_words,
        "word_vectors": [*vectors, ("Bral", [9.0] * 5), ("42", [0.0] * 5)],
        "feature_shards": _generate_feature_shards(rng),
        **_generate_supplied_tables(rng, user_ids, item_ids),
    }


def _generate_interactions(
    rng: random.Random, user_ids: list[int], item_ids: list[int]
) -> list[tuple]:
    event_types = [*EVENT_STRENGTHS, "VIEW", "VIEW", "VIEW", None, "view", "LIKE "]
    rows = []
    for seq in rng.sample(range(10_000), 2_400):
        user_index = (
            0 if rng.random() < 1 / 3 else int(len(user_ids) * rng.random() ** 3)
        )
        item_id = (
            item_ids[1]
            if rng.random() < 1 / 3
            else rng.choice(item_ids[: 4 if user_index > 40 else None])
        )
        region = (
            rng.choice(["07", "?", "JH", "0", "", None, f"r{user_index}"])
            if user_index % 3 != 1
            else None
        )
        country = (
            rng.choice(["XA", "XA", "XB", "xb", "0", None])
            if user_index % 5 != 1
            else None
        )
        user_agent = rng.choice(["Reader/1 (x)", "Reader/1", " leading", "0", None])
        ts = rng.choice([-1, 0, 86_399, 86_400, rng.randrange(-(10**7), 10**7)])
        rows.append(
            make_event_row(
                seq,
                user_ids[user_index],
                item_id,
                rng.choice(event_types),
                ts,
                region,
                country,
                user_agent,
            )
        )
    return [
        *rows,
        *((10_000 + i, *row[1:]) for i, row in enumerate(rows[:40])),
        make_event_row(20_000, 77, 78, None),
    ]


def _articles(rng: random.Random, item_ids: list[int]) -> list[tuple]:
    def generate_text(num_words: int) -> str:
        return " ".join(
            rng.choices(
                [*rng.sample(_WORDS, 6), *rng.sample(_EDGE_CASE_WORDS, 3)], k=num_words
            )
        )

    edge_case_bodies = [None, "", "the uma a", "42 42", "unheard-of words"]
    duplicate_body = generate_text(20)
    rows = []
    for seq, item_id in zip(
        rng.sample(range(1_000), 170),
        [*item_ids[:135], *rng.choices(item_ids[:140], k=35)],
    ):
        lang = rng.choice(["en", "en", "en", "pt", "pt", "es", "EN", None])
        event_type = rng.choice(["CONTENT SHARED"] * 18 + ["CONTENT REMOVED", None])
        if seq % 3 == 0:
            rows.append(
                make_article_row(seq, item_id, duplicate_body, lang, kind=event_type)
            )
        elif seq % 10 == 1:
            rows.append(
                make_article_row(
                    seq, item_id, rng.choice(edge_case_bodies), lang, kind=event_type
                )
            )
        else:
            rows.append(
                make_article_row(
                    seq,
                    item_id,
                    generate_text(25),
                    lang,
                    generate_text(3),
                    f"https://{generate_text(1)}.example/p",
                    event_type,
                )
            )
    return rows


def _generate_interaction_lines(
    rng: random.Random, user_ids: list[int], item_ids: list[int]
) -> list[tuple]:
    valid_lines = [
        f"5,LIKE,{rng.choice(item_ids)},{rng.choice([*user_ids[38:], 99])},1,,07,XA"
        for _ in range(40)
    ]
    edge_case_lines = [
        '"1","VIEW","2","3","4","a ""quoted"", agent","",""',
        "-9223372036854775808,COMMENT CREATED,007,-0,9223372036854775807, padded ,\\,?",
        "",
        EVENT_HEADER,
        "1,VIEW,2,3,4,,",
        "1,VIEW,2,3,4,,,,",
        '1,VIEW,2,3,4,"cut off,,',
        '1,VIEW,2,3,4,"closed"early,,',
        '1,VIEW,2,3,4,stray"quote,,',
        "1,VIEW,9223372036854775808,3,4,,,",
        "1e3,VIEW,2,3,4,,,",
        "+1,VIEW,2,3,4,,,",
        " 1,VIEW,2,3,4,,,",
        "١,VIEW,2,3,4,,,",
        ",nonsense,2,3,4,,,",
        "1,view,2,3,4,,,",
        "1,,2,3,4,,,",
    ]
    lines_by_file = {
        1: [EVENT_HEADER, *valid_lines, valid_lines[0], *edge_case_lines],
        2: [
            "extra," + ",".join(reversed(EVENT_HEADER.split(","))),
            f"x,XB,JH,app,4,{user_ids[0]},{item_ids[1]},FOLLOW,9",
        ],
        3: [EVENT_HEADER],
        4: ["timestamp,eventType,contentId,personId,sessionId", "1,VIEW,2,3,4"],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows += [*rows[:9], (5, 2, valid_lines[1]), (5, 2, valid_lines[1])]
    rng.shuffle(rows)
    return sorted(rows, key=lambda row: row[:2] == (1, 1))


def _generate_article_files(item_ids: list[int]) -> list[tuple]:
    mixed_records = [
        ARTICLE_HEADER,
        '1,CONTENT SHARED,11,1,1,u,"a ""title""","clol clom\r\n\r\nclon, \\",en',
        "",
        f'1,CONTENT SHARED,{item_ids[1]},1,1,,"",,',
        f"1,CONTENT REMOVED,{item_ids[2]},1,1,u,t,b,en",
        "1,CONTENT SHARED,12,1,1,u,t",
        "x,CONTENT SHARED,12,1,1,u,t,b,en",
        '1,CONTENT SHARED,12,1,1,u,5" disk,b,en',
        "1,CONTENT SHARED,13,1,1,,,unheard,pt",
        "9,CONTENT SHARED,14,1,1,u,t,ful fum,pt",
    ]
    schema_drift_records = [
        "lang,more," + ARTICLE_HEADER.removesuffix(",lang"),
        "en,,1,CONTENT SHARED,14,1,1,u,t,gil gim gin",
    ]
    unclosed_quote_records = [
        ARTICLE_HEADER,
        '1,CONTENT SHARED,15,1,1,u,t,"never closed,en',
        "1,CONTENT SHARED,16,1,1,u,t,b,en",
    ]
    file_contents = [
        "\r\n".join(mixed_records) + "\r\n",
        "\n".join(schema_drift_records),
        ARTICLE_HEADER,
        "\n".join(unclosed_quote_records),
        "",
    ]
    return list(enumerate(file_contents, 1))[::-1]


def _generate_feature_shards(rng: random.Random) -> list[tuple]:
    """Generate examples with collinear and constant features, duplicates, and a label found only in the first fold."""
    rows = []
    for example_id in rng.sample(range(1, 1_000), 119):
        label = rng.choice([1, 1, 1, 2, 2, 3, 5])
        signal = [rng.gauss(label, 0.4), rng.gauss(label % 2, 0.3), rng.gauss(0, 0.01)]
        flag = float(rng.random() < 0.3)
        rows.append(
            (
                example_id,
                rng.randint(1, 4),
                [*signal, signal[0] - signal[1], flag, 1 - flag, 0.0, 1.0],
                label,
            )
        )
    return [
        *rows,
        *((2_000 + i, *row[1:]) for i, row in enumerate(rows[:3])),
        (-5, 1, [4.0] * 8, 4),
    ]


def _generate_supplied_tables(
    rng: random.Random, user_ids: list[int], item_ids: list[int]
) -> dict[str, list[tuple]]:
    def sample_item_ids() -> list | None:
        length = rng.choice([None, 0, 1, 3, 10, 60, 120, 120, 200])
        return (
            None
            if length is None
            else rng.choices([*item_ids[:110], None, 404], k=length)
        )

    def sample_scores() -> list | None:
        values = [
            0.5,
            0.5,
            0.0,
            -0.0,
            -1.0,
            float("nan"),
            None,
            float("inf"),
            rng.random(),
            rng.random(),
        ]
        return rng.choice(
            [None, [], *(rng.choices(values, k=length) for length in (4, 90, 130))]
        )

    supplied_user_ids = [*user_ids[:24], 55]
    return {
        "supplied_lists": [
            (user_id, ranker, sample_item_ids())
            for user_id in supplied_user_ids
            for ranker in ("r1", "r2", "r3", "r4", "R1")
            if rng.random() < 0.85
        ],
        "supplied_truth": [
            (user_id, sample_item_ids()) for user_id in [*supplied_user_ids[3:], 56]
        ],
        "supplied_scores": [
            (user_id, rng.choice([1, 1, 1, 2, 3, 4]), sample_scores())
            for user_id in supplied_user_ids
        ],
        "score_batches": [
            (1, rng.choices([*item_ids, None], k=110)),
            (2, [5, 5, None, 6]),
            (3, []),
        ],
    }
