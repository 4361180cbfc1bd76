"""Write and read Zstandard-compressed web archives (``.warc.zst``).

Each file starts with a skippable frame containing a compression dictionary trained on the records. Every record is a
separate frame, which allows random access by offset, while the dictionary captures the markup common to all pages.
A duplicate payload is written as a revisit record that references the original response.

Records are built in Spark SQL and written with Spark's own file writer. Archives can therefore be written to any
storage that Spark supports, and failed or retried tasks leave no partial or duplicate output.
"""

import hashlib
import io
import struct
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    Batches,
    map_batches,
    slice_batches,
)
from touchline.operators.sampling import bounded_sample
from touchline.runtime import broadcast_if_small, materialize_to_parquet
from touchline.sources.folders import Folder

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A skippable frame starts with one of sixteen magic numbers and its length. The format reserves one for the dictionary.
FRAME_HEADER = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack(FRAME_HEADER, 0x184D2A50, 0)

SAMPLE_BYTES = 2**14
MAX_CONCURRENT_RENAMES = 32

RECORDS_SCHEMA = (
    "file string, record_type string, record_id string, page_id long, url string, refers_to long,"
    " payload_digest string, payload_bytes long, payload binary"
)


def build_warc_records(
    pages: DataFrame, date: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Return each row's ``page_id`` and uncompressed WARC ``record``, with UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response and
    the rest become revisits. Null HTML gives an empty payload and a missing ``url`` defaults to ``about:blank``. Rows
    with a null id are always responses, and duplicate rows produce identical records.
    """
    raw_url = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    url = F.replace(
        F.replace(raw_url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    cleaned = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
    )
    hashed = cleaned.withColumn("digest", F.sha2("payload", 256))

    eligible = hashed.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    counts = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    originals = materialize_to_parquet(counts.where("n > 1").drop("n"))
    estimated_bytes = (
        originals.selectExpr("sum(192 + octet_length(first.url))").first()[0] or 0
    )
    # Both sides are materialized so that adaptive query execution can handle skew from very common payloads.
    joined = hashed.join(
        broadcast_if_small(originals, estimated_bytes, row_bytes=1), "digest", "left"
    )
    return joined.select(
        "page_id", _record(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("record")
    )


def train_dictionary(
    records: DataFrame, size: int, max_samples: int, total: int | None = None
) -> bytes:
    """Train a dictionary on the first 16 KiB of up to ``max_samples`` records. Return ``b""`` if there are too few."""
    prefixes = records.select(
        "page_id", F.substring("record", 1, SAMPLE_BYTES).alias("record")
    )
    samples = (
        bounded_sample(prefixes, max_samples, "page_id", total=total)
        .toArrow()["record"]
        .to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            size, samples, k=512, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 112_640,
    max_samples: int = 2_000,
    file_bytes: int = 32 * 2**20,
    level: int = 3,
) -> None:
    """Write the records from ``build_warc_records`` to a new folder. ``date`` defaults to the current time.

    Files roll over once they reach ``file_bytes``. The dictionary is omitted if there are too few pages to train one.
    """
    records = build_warc_records(pages, date or datetime.now(UTC), min_revisit_bytes)
    dictionary = train_dictionary(
        records, dictionary_bytes, max_samples, total=pages.count()
    )
    files = map_batches(
        records.select("record"),
        partial(_compress, dictionary, level, file_bytes),
        "content binary",
    )

    # The text writer emits each value's bytes unchanged, then a line separator. Use a skippable frame as the separator.
    writer = files.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME.decode())
    _rename_archive_files(Folder(pages.sparkSession, folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of archives written by ``write_archives``, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null ``payload``, with the
    original page's id in ``refers_to``. A truncated record or a response with a digest mismatch raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    return map_batches(
        files.select("path", "content"), partial(_read_files, schema), RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each record from ``read_archives``, resolving revisit payloads."""
    responses = records.where("record_type = 'response'")
    revisits = materialize_to_parquet(
        records.where("record_type = 'revisit'").select(
            "page_id", "url", "payload_digest"
        )
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest"
    )
    payloads = materialize_to_parquet(
        referenced.select("payload_digest", "payload").distinct()
    )
    columns = ("page_id", "url", "CAST(payload AS string) AS html")
    resolved = revisits.join(payloads.hint("merge"), "payload_digest", "left")
    return responses.selectExpr(*columns).union(resolved.selectExpr(*columns))


def _rename_archive_files(folder: Folder) -> None:
    """Change Spark's ``.txt`` file extension to ``.warc.zst``. Renames are I/O-bound, so they run concurrently."""
    part_files = [name for name in folder.names() if name.startswith("part-")]
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda name: folder.move(
                    name, folder, name.removesuffix(".txt") + ".warc.zst"
                ),
                part_files,
            )
        )


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so that revisits can reference their response and retried tasks write the same ids."""
    md5_hex = F.md5(F.concat_ws(" ", page_id_col, url_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF)).cast("binary")


def _record(date: str) -> Column:
    is_revisit = F.col("page_id") != F.col("first.page_id")
    http = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first.page_id", "first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Page-ID": F.when(is_revisit, F.col("first.page_id")),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http) + F.length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http, body, F.lit(2 * CRLF.encode())
    )


def _compress(
    dictionary: bytes, level: int, file_bytes: int, batches: Batches
) -> Batches:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level=level, dict_data=zstd_dict, write_checksum=True
    ).compress
    dict_frame = (
        struct.pack(FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    content = bytearray(dict_frame)
    for batch in slice_batches(batches, "record"):
        for record in batch["record"].to_pylist():
            content += compress(record)
            if len(content) >= file_bytes:
                yield pa.record_batch({"content": [content]})
                content = bytearray(dict_frame)
    if len(content) > len(dict_frame):
        yield pa.record_batch({"content": [content]})


def _read_files(schema: pa.Schema, batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in _parse_records(_decompressed(content.as_buffer())):
                records.append(record | {"file": path})
                buffered_bytes += ROW_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _decompressed(content: pa.Buffer) -> io.BufferedReader:
    magic, size = struct.unpack_from(FRAME_HEADER, content or EMPTY_FRAME)
    zstd_dict = None
    if magic == DICTIONARY_MAGIC:
        zstd_dict = zstandard.ZstdCompressionDict(
            content.slice(len(EMPTY_FRAME), size).to_pybytes()
        )
    return io.BufferedReader(
        zstandard.ZstdDecompressor(zstd_dict).stream_reader(
            content, read_across_frames=True
        )
    )


def _parse_records(stream: io.BufferedReader) -> Iterator[dict]:
    while stream.readline():
        fields = _parse_fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if stream.read(4) != 2 * CRLF.encode():
            raise ValueError(f"Record {fields['WARC-Record-ID']} is cut short.")
        block.readline()
        http_headers = _parse_fields(block)
        payload = block.read()
        is_response = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if is_response and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its digest."
            )
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield {
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "refers_to": refers_to and int(refers_to),
            "payload_digest": digest,
            "payload_bytes": (
                len(payload) if is_response else int(http_headers["Content-Length"])
            ),
            "payload": payload if is_response else None,
        }


def _parse_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode(errors="replace").removesuffix(CRLF):
        name, _, fields[name] = line.partition(": ")
    return fields
