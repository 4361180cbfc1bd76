"""Load results files into a downloads DataFrame, from storage or over HTTP."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import checkpoint

TIMEOUT_SECONDS = 30
PAUSE_SECONDS = 0.5
CONNECTIONS = 4

# Folder reads retain these metadata columns so that filters on them can skip files without opening them.
FILE_CLOCK = "modificationTime"
FILE_SIZE = "length"
FILE_URI = "file_uri"

Fetch = Callable[[str], tuple[int | None, bytes | None]]


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder, laid out as SEASON/LEAGUE.csv and new/LEAGUE.csv, as one row per file.

    ``fetched_at`` is the file's modification time, so only changed files are reloaded. Zero-byte files and
    files deleted during the job are skipped.
    """
    options = {
        "pathGlobFilter": "*.csv",
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
    }
    files = spark.read.format("binaryFile").options(**options).load(folder)
    modified_at_utc = f"timestampadd(MICROSECOND, unix_micros({FILE_CLOCK}), TIMESTAMP_NTZ '1970-01-01')"
    columns = (
        "path AS source_url",
        f"{modified_at_utc} AS fetched_at",
        "200 AS http_status",
        "content",
    )
    return _with_file_id(
        files.selectExpr(
            *columns, FILE_CLOCK, FILE_SIZE, f"_metadata.file_path AS {FILE_URI}"
        )
    )


def http_get(url: str) -> tuple[int | None, bytes | None]:
    """Return the status and body of a GET request. Both are None after a timeout or connection error."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_files(
    manifest: DataFrame,
    num_connections: int = CONNECTIONS,
    pause_seconds: float = PAUSE_SECONDS,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Download every ``source_url`` on the executors and record each attempt, including failures.

    Requests are throttled: up to ``num_connections`` tasks run concurrently, each pausing after every file.
    The result is checkpointed so that later actions do not repeat the requests.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["source_url"]:
                status, content = fetch(url)
                now = datetime.now(UTC).replace(tzinfo=None)
                yield pd.DataFrame(
                    [
                        {
                            "source_url": url,
                            "fetched_at": now,
                            "http_status": status,
                            "content": content,
                        }
                    ]
                )
                time.sleep(pause_seconds)

    urls = manifest.select("source_url").repartition(num_connections, "source_url")
    output_schema = (
        "source_url string, fetched_at timestamp_ntz, http_status int, content binary"
    )
    return _with_file_id(checkpoint(urls.mapInPandas(fetch_partition, output_schema)))


def _with_file_id(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr("xxhash64(source_url, fetched_at) AS file_id", "*")
