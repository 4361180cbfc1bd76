"""Tests for warehouse ingestion: building the source manifest and fetching files."""

import pytest
from pyspark import TaskContext

from tests import awkward_data
from tests.support import download, downloads, create_df, values
from touchline.plans import tables
from touchline.schemas import FEEDS_SCHEMA
from touchline.sources.downloads import fetch_files, http_get
from touchline.sources.inputs import RAW_MATCHES
from touchline.sources.manifest import build_source_manifest

SINGLE_MATCH_CSV = b"Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR\n14/08/93,Alder,Birch,1,0,H\n"


def write_landing_table(output_dir, rows: list[dict]) -> str:
    return awkward_data.write_tables(
        output_dir, {"raw_matches": [row | {"_extra_columns": None} for row in rows]}
    )


@pytest.fixture
def feeds(spark):
    return create_df(
        spark,
        FEEDS_SCHEMA,
        [
            {"league_code": "E0", "feed": "main"},
            {"league_code": "ARG", "feed": "extra"},
        ],
    )


def test_manifest_covers_season_range(feeds):
    urls = values(
        build_source_manifest(feeds, 1999, 2000, "https://host.example/", "archive"),
        "source_url",
    )
    paths = ["archive/0001/E0.csv", "archive/9900/E0.csv", "new/ARG.csv"]
    assert urls == [(f"https://host.example/{path}",) for path in paths]
    assert values(build_source_manifest(feeds, 2000, 1999), "league_code") == [("ARG",)]


def test_fetches_each_file_once_across_multiple_partitions(spark):
    # The URLs are fake and fetch is stubbed, so no requests are sent.
    urls = [f"https://feed.example/new/L{i:02d}.csv" for i in range(40)]
    manifest_df = spark.createDataFrame([(url,) for url in urls], "source_url string")
    downloads_df = fetch_files(
        manifest_df,
        pause_seconds=0,
        fetch=lambda url: (200, b"%d" % TaskContext.get().partitionId()),
    )
    assert sorted(row.source_url for row in downloads_df.collect()) == urls
    assert downloads_df.select("content").distinct().count() == 4


def test_http_get_returns_no_status_without_response(tmp_path):
    assert http_get((tmp_path / "absent.csv").as_uri()) == (None, None)
