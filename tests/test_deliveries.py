"""Tests for ingesting directories of delivered CSV files. All data is synthetic, including the malformed records."""

import gzip
import random

import pytest

from readnext.operators.ingest import parse_article_files, parse_article_records
from readnext.plans import ingestion, preparation
from readnext.sources.deliveries import Manifest, read_csv_records
from readnext.stores.new_site import create_site
from tests import sites
from tests.compare import assert_same_rows


def write_delivery(path, header, *records):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "\n".join([header, *records]).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def make_view_records(*item_ids):
    return [f"1,VIEW,{item_id},1,1,,," for item_id in item_ids]


def test_files_are_identified_by_full_path_and_are_append_only(
    spark, empty_site, tmp_path
):
    def write_and_ingest(relative_path, *item_ids):
        input_dir = write_delivery(
            tmp_path / relative_path, sites.EVENT_HEADER, *make_view_records(*item_ids)
        )
        ingested_df = ingestion.ingest_interaction_files(
            spark, empty_site, str(tmp_path / "out"), input_dir
        )
        return {row.item_id: row.file_id for row in ingested_df.collect()}

    write_delivery(
        tmp_path / "tue" / "01.csv", sites.EVENT_HEADER, *make_view_records(1)
    )
    write_delivery(
        tmp_path / "tue" / "1.csv.gz", sites.EVENT_HEADER, *make_view_records(3)
    )
    assert write_and_ingest("tue/1.csv", 2) == {1: 1, 2: 2, 3: 3}
    assert write_and_ingest("mon/1.csv", 4) == {1: 1, 2: 2, 3: 3, 4: 4}
    assert write_and_ingest("mon/1.csv", 4, 5) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    with pytest.raises(
        ValueError, match="file 4 was delivered again with different records"
    ):
        write_and_ingest("mon/1.csv", 6)


def test_date_named_files_with_bom_are_ingested_in_natural_order(
    spark, empty_site, tmp_path
):
    for month in range(1, 13):
        filename = f"2016-{month}.csv"
        bom = "\N{BYTE ORDER MARK}"
        articles_dir = write_delivery(
            tmp_path / "pages" / filename,
            bom + sites.ARTICLE_HEADER,
            f"1,CONTENT SHARED,1,1,1,,,m{month},en",
        )
        events_dir = write_delivery(
            tmp_path / "reads" / filename,
            bom + sites.EVENT_HEADER,
            f"1,VIEW,1,1,1,,r{month},c{month}",
        )
    assert [
        row.body
        for row in ingestion.merge_new_articles(
            spark, empty_site, csv_folder=articles_dir
        ).collect()
    ] == ["m12"]
    create_site(spark, str(tmp_path / "site"), events_dir, articles_dir)
    assert preparation.user_locations(spark, str(tmp_path / "site")).collect() == [
        (1, "c12", "r12")
    ]


def test_multi_split_read_matches_whole_file_read(spark, tmp_path, settings):
    rng = random.Random(4)
    valid_record = (
        '1,CONTENT SHARED,1,1,1,,"a ""b""\r\n\n"",c",'
        + '"'
        + "long,\n" * 40
        + '",en\r\n'
    )
    fragments = [valid_record, "\n", "\r\n", ",", '"', '""', "x", 'stray"quote', "\r"]
    file_contents = [
        f"\n{sites.ARTICLE_HEADER}\n{valid_record}{''.join(rng.choices(fragments, k=60))}."
        for _ in range(4)
    ]
    for i, content in enumerate(file_contents):
        write_delivery(tmp_path / "in" / f"{i}.csv", content)
    settings("spark.sql.files.maxPartitionBytes", "150")
    records_df = read_csv_records(
        str(tmp_path / "in"), Manifest(spark, str(tmp_path / "manifest"))
    )
    whole_files_df = spark.createDataFrame(
        sites.make_arrow_table("article_files", list(enumerate(file_contents, 1)))
    )
    assert_same_rows(
        parse_article_records(records_df).toArrow(),
        parse_article_files(whole_files_df).toArrow(),
    )


def test_quote_state_propagates_across_splits(spark, tmp_path, settings):
    records = [
        "h",
        '"',
        "a,b",
        'x,"\n\ny,z\n","\n"',
        '"\n"',
        'stray"quote',
        '"\n""\n"',
        "last",
    ]
    records[1] += "\nplain" * 30 + '"'
    input_dir = write_delivery(tmp_path / "in" / "1.csv", *records)
    settings("spark.sql.files.maxPartitionBytes", "3")
    result_df = read_csv_records(input_dir, Manifest(spark, str(tmp_path / "manifest")))
    assert sorted(
        (row.record_no, row.record_text) for row in result_df.collect()
    ) == list(enumerate(records))
