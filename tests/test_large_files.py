"""Tests that reading files in byte ranges gives the same results as reading them whole."""

from random import Random

import pytest

from tests import awkward_data
from tests.support import assert_same_rows, records, values
from touchline.runtime import checkpoint
from touchline.sources.downloads import read_download_folder
from touchline.sources.large_files import read_folder_blocks
from touchline.sources.match_files import (
    summarize_file_status,
    landing_rows,
    split_into_record_blocks,
)


def create_downloads_df(spark, base_dir, contents):
    (season_dir := base_dir / "odd [name] 100%" / "9394").mkdir(parents=True)
    for i, content in enumerate(contents):
        (season_dir / f"L{i}.csv").write_bytes(content)
    return read_download_folder(spark, str(base_dir))


@pytest.mark.parametrize("chunk_lines", [1, 3])
def test_quoted_fields_can_span_chunks_and_byte_ranges(
    spark, tmp_path, configure, chunk_lines
):
    # Synthetic files: a random mix of quotes, line endings and invalid UTF-8 bytes.
    rng = Random(chunk_lines)
    tokens = [
        b"a",
        b"bc",
        b",",
        b',"',
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r.",
        b"\xe9",
    ]
    header = b'\xef\xbb\xbf\n\n\n\nHomeTeam,"Away\nTeam",FTHG,x,y,z\n'
    contents = [
        header + b"".join(rng.choices(tokens, k=rng.randrange(900))) for _ in range(30)
    ]
    contents += [
        (row["content"] or b"").rstrip(b"\r")
        for row in awkward_data.generate_tables()["match_files"]
    ]
    files_df = create_downloads_df(spark, tmp_path, [*contents, b"\n" * 30, b"x\n1"])
    whole_read_df = checkpoint(split_into_record_blocks(files_df))

    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.maxPartitionNum", 8)
    range_read_df = checkpoint(
        read_folder_blocks(files_df, max_whole_bytes=10, chunk_lines=chunk_lines)
    )
    expected_summaries = records(summarize_file_status(whole_read_df))
    assert {summary["status"] for summary in expected_summaries} == {
        "loaded",
        "unreadable",
        "empty",
    }
    assert_same_rows(summarize_file_status(range_read_df), expected_summaries)
    assert_same_rows(landing_rows(range_read_df), landing_rows(whole_read_df))


def test_large_file_is_not_read_as_single_binary_value(spark, tmp_path, configure):
    configure("spark.sql.sources.binaryFile.maxLength", 20)
    files_df = create_downloads_df(
        spark, tmp_path, [b"HomeTeam\nAlder\n", b"HomeTeam\n" + b"Birch\n" * 50]
    )
    blocks_df = read_folder_blocks(files_df, max_whole_bytes=20, chunk_lines=7)
    assert values(summarize_file_status(blocks_df), "league_code", "kept_rows") == [
        ("L0", 1),
        ("L1", 50),
    ]
