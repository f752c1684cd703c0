"""What the batch jobs write, and how they behave when they are run again or restarted."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from readnext.cli import main
from readnext.plans import embeddings, ingestion, preparation
from readnext.sources.site import table_path
from readnext.sources.tables import Table
from tests import brute_force, sites
from tests.compare import assert_same_rows, run_sql_definition, to_ranked_lists


def stored(spark, folder, name):
    return Table(spark, f"{folder}/{name}").read()


def simulate_interrupted_write(folder, name):
    """Leave a table as a job that was stopped during its last write would."""
    max((folder / name).glob("*/_SUCCESS")).unlink()


def test_rejected_events_are_quarantined(spark, odd_site, tmp_path):
    valid = preparation.weighted_events(spark, odd_site, str(tmp_path)).select("seq")
    both = valid.union(stored(spark, tmp_path, "rejected_events").select("seq"))
    assert_same_rows(
        both.toArrow(),
        pq.read_table(table_path(odd_site, "interactions"), columns=["seq"]),
    )


def test_strict_mode_names_the_unknown_type(spark, tmp_path):
    site = sites.write_site(
        tmp_path,
        {
            "interactions": [
                sites.make_event_row(1, 1, 1),
                sites.make_event_row(2, 1, 1, "WAVE"),
            ]
        },
    )
    with pytest.raises(PySparkException, match="unknown event type 'WAVE'"):
        preparation.weighted_events(spark, site, strict=True).count()


@pytest.mark.parametrize(
    "job, stopped_at",
    [
        ("ingest_interaction_files", "delivered_events/quarantine"),
        ("ingest_article_files", "delivered_articles/accepted"),
        ("merge_new_ratings", "pair_strengths"),
        ("merge_new_articles", "catalogue"),
    ],
)
def test_a_delivery_counts_once_after_a_stop_and_after_a_rerun(
    spark, odd_site, tmp_path, job, stopped_at
):
    getattr(ingestion, job)(spark, odd_site, str(tmp_path))
    simulate_interrupted_write(tmp_path, stopped_at)
    for _ in range(2):
        assert_same_rows(
            getattr(ingestion, job)(spark, odd_site, str(tmp_path)).toArrow(),
            run_sql_definition(odd_site, job),
        )


def test_event_files_are_read_from_a_folder_in_many_splits(
    spark, empty_site, tmp_path, settings
):
    lines = [
        sites.EVENT_HEADER,
        *(f"{number},VIEW,1,1,1,,," for number in range(2, 300)),
        "",
        "made-up bad line",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "7.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "in" / "monday.csv").write_text("\n".join(lines[:3]))
    settings("spark.sql.files.maxPartitionBytes", "1000")
    rows = ingestion.ingest_interaction_files(
        spark, empty_site, str(tmp_path), str(tmp_path / "in")
    ).collect()
    assert [row.line_no == row.ts for row in rows if row.status == "ok"] == [True] * 300
    quarantined = sorted(
        stored(spark, tmp_path, "delivered_events/quarantine").collect()
    )
    assert quarantined == [(1, 300, "shape", ""), (1, 301, "shape", "made-up bad line")]


def test_later_deliveries_merge_without_the_old_logs(spark, empty_site, tmp_path):
    old = {
        "interactions": [sites.make_event_row(item, 1, item) for item in range(4)],
        "articles": [sites.make_article_row(1, 1, "old")],
    }
    site = sites.write_site(tmp_path, old)
    output = str(tmp_path / "out")

    def deliver(job, data_dir, name, header, *records):
        folder = tmp_path / job.__name__
        folder.mkdir(exist_ok=True)
        (folder / name).write_text("\n".join([header, *records]))
        return job(spark, data_dir, output, str(folder)).orderBy("item_id").collect()

    rows = deliver(
        ingestion.merge_new_ratings,
        site,
        "1.csv",
        sites.EVENT_HEADER,
        "1,VIEW,4,1,1,,,",
    )
    assert [(row.strength, row.change) for row in rows] == [(1, "inserted")] * 5
    rows = deliver(
        ingestion.merge_new_ratings,
        empty_site,
        "2.csv",
        sites.EVENT_HEADER,
        "1,LIKE,4,1,1,,,",
    )
    assert [(row.strength, row.change) for row in rows] == [(1, "unchanged")] * 4 + [
        (3, "updated")
    ]

    def shared(item, body):
        return f'1,CONTENT SHARED,{item},1,1,,,"{body}",en'

    deliver(
        ingestion.merge_new_articles,
        site,
        "9.csv",
        sites.ARTICLE_HEADER,
        shared(1, "early"),
    )
    later = shared(1, "new\nlines"), shared(2, "b")
    rows = deliver(
        ingestion.merge_new_articles, empty_site, "8.csv", sites.ARTICLE_HEADER, *later
    )
    assert [(row.body, row.change) for row in rows] == [
        ("new\nlines", "replaced"),
        ("b", "inserted"),
    ]


def test_a_site_made_from_csv_alone_can_recommend_with_learned_word_vectors(
    spark, tmp_path
):
    topics = ["the sail and mast, harbour", "um trem e trilho\nestação"]
    pages = [
        f'1,CONTENT SHARED,{item},1,1,,,"{topics[item % 2]}",{("en", "pt")[item % 2]}'
        for item in range(12)
    ]
    reads = [
        f"{99 - item},FOLLOW,{item},{user},1,,,"
        for user in (0, 1)
        for item in range(user, 12, 2)
    ]
    (tmp_path / "pages.csv").write_text(
        "\n".join([sites.ARTICLE_HEADER, *pages]), "utf-8"
    )
    (tmp_path / "reads.csv").write_text(
        "\n".join([sites.EVENT_HEADER, "made-up bad line", *reads])
    )

    site = str(tmp_path / "site")
    learned = str(tmp_path / "learned")
    main(
        [
            "create_site",
            site,
            str(tmp_path / "reads.csv"),
            str(tmp_path / "pages.csv"),
            "--save",
            f"{site}/report",
        ]
    )
    report = [
        ("articles", "ok", 12),
        ("interactions", "ok", 12),
        ("interactions", "shape", 1),
    ]
    assert sorted(stored(spark, site, "report").collect()) == report
    last_events = preparation.latest_event_per_user(spark, site).select(
        "seq", "item_id"
    )
    assert sorted(last_events.collect()) == [(6, 10), (12, 11)]

    words = (
        embeddings.fit_word_vectors(spark, site, learned).toArrow()["token"].to_pylist()
    )
    assert sorted(words) == ["estação", "harbour", "mast", "sail", "trem", "trilho"]
    lists = to_ranked_lists(
        embeddings.recommend_embedding(
            spark, site, k=6, word_vectors_dir=learned
        ).toArrow()
    )
    assert lists == {user: list(range(user, 12, 2)) for user in (0, 1)}


def test_learned_word_vectors_recall_nearly_as_much_as_ready_made_ones(
    spark, medium_site
):
    rows = {
        row.word_vectors: row
        for row in embeddings.fitted_embedding_recall(spark, medium_site).collect()
    }
    assert rows["fitted"].users >= 0.99 * rows["ready_made"].users
    by_chance = 100 / len(run_sql_definition(medium_site, "article_catalogue"))
    assert rows["fitted"].recall >= 0.9 * rows["ready_made"].recall > by_chance


def test_command_line_passes_options_and_saves_the_result(spark, odd_site, tmp_path):
    options = [
        "--k",
        "2",
        "--rankers",
        "r3",
        "r4",
        "--weights",
        "10",
        "0",
        "--save",
        str(tmp_path),
    ]
    main(["blend_supplied_lists", odd_site, *options])
    rows = Table(spark, str(tmp_path)).read().collect()
    assert {row.rank for row in rows} == {1, 2} and {row.tier for row in rows} <= {
        "both",
        "r3",
    }
