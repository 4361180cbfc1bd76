import re
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from touchline.llm import queries
from touchline.llm.warc import (
    EMPTY_FRAME,
    read_archives,
    restore_pages,
    build_warc_records,
    write_archives,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_archived_pages_matches_duckdb(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = sorted(connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall())
    assert (
        sorted(map(tuple, queries.archived_pages(spark, medium_dir).collect()))
        == expected
    )


def test_each_file_has_dictionary_then_one_frame_per_record(
    spark, medium_dir, tmp_path
):
    pages_df = queries.read_table(spark, medium_dir, "pages")
    write_archives(pages_df, str(tmp_path / "crawl"), file_bytes=200_000)
    files = list((tmp_path / "crawl").glob("*.warc.zst"))
    records = []
    frame_bytes = 0
    for content in (file.read_bytes() for file in files):
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        dict_end = 8 + int.from_bytes(content[4:8], "little")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8:dict_end])
        )
        remaining = content[dict_end:]
        frame_bytes += len(remaining)
        while remaining != EMPTY_FRAME:
            frame_decoder = decompressor.decompressobj()
            records.append(frame_decoder.decompress(remaining))
            remaining = frame_decoder.unused_data
    assert len(files) > 1 and len(records) == pages_df.count()
    for header, _, block in (record.partition(b"\r\n\r\n") for record in records):
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"\r\nContent-Length: %d" % (len(block) - 4)
        )
    assert frame_bytes < 0.85 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages: one body mimics a WARC record and one URL attempts header injection.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(1, 400_000),
    ]
    rows = [
        (page_id, f"https://example.com/é {page_id}", body)
        for page_id, body in enumerate(bodies, 100)
    ]
    rows += [(page_id, None, "é" * 50) for page_id in (5, 0, 0, 7, 7, None)]
    rows += [(page_id, "x:\r\nWARC-Type: revisit", "y" * 99) for page_id in (1, 2)]
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(tmp_path / "crawl"),
    )
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload_bytes", "payload"
    )
    assert sorted(map(tuple, revisits_df.collect())) == [
        (5, 0, 100, None),
        (7, 0, 100, None),
        (7, 0, 100, None),
    ]
    expected = [
        (page_id, (url or "about:blank").replace("\r\n", "%0D%0A"), html or "")
        for page_id, url, html in rows
    ]
    assert Counter(map(tuple, restore_pages(records_df).collect())) == Counter(expected)


def test_revisit_record_references_original_response(spark):
    pages_df = spark.createDataFrame(
        [(1, "https://a.example/", "z" * 100), (2, "https://b.example/", "z" * 100)],
        PAGES_SCHEMA,
    )
    rows = sorted(
        build_warc_records(pages_df, datetime(2030, 1, 2, tzinfo=UTC)).collect()
    )
    response, revisit = (
        dict(re.findall(r"(WARC-[\w-]+): (.*)\r", row.record.decode())) for row in rows
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://a.example/"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2030-01-02T00:00:00Z"
    )


def test_corrupt_payload_fails_digest_check(spark, tmp_path):
    record = (
        build_warc_records(
            spark.createDataFrame([(1, None, "intact")], PAGES_SCHEMA),
            datetime.now(UTC),
        )
        .first()
        .record
    )
    # Deliberately corrupt the payload.
    (tmp_path / "bad.warc.zst").write_bytes(
        zstandard.compress(record.replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "crawl"))
    assert read_archives(spark, str(tmp_path / "crawl")).collect() == []
