"""Write WARC archives with deduplicated payloads, and read them back with revisits resolved."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.files import Folder
from tillbook.llm.blocks import to_utf8_bytes
from tillbook.llm.warc_records import RECORD_SCHEMA, read_records, serialize_record
from tillbook.operators.joins import attach, broadcast_if_small, anti_join
from tillbook.operators.pick import last_per_key
from tillbook.session import written, materialize_narrow

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**23
_BATCH_ROWS = 256
_GZIP_LEVEL = 3


def pages_to_captures(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert ``pages`` (``page_id``, ``url``, ``html``) to the ``write_archives`` input schema.

    Null html becomes an empty payload and a null url ``about:blank``. Other columns are ignored.
    """
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        to_utf8_bytes(
            F.format_string(_HTTP_HEADER_TEMPLATE, F.length(to_utf8_bytes("html")))
        ).alias("http_head"),
        to_utf8_bytes("html").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    *,
    least_bytes: int = 0,
    records_per_file: int = 5_000,
) -> None:
    """Write one record per capture, with new headers, to ``.warc.gz`` files in a new directory.

    Captures have ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``, as returned by
    ``pages_to_captures`` and ``resolve_revisits``. Payloads of at least ``least_bytes`` are
    deduplicated: the capture with the smallest page id (nulls last, duplicate rows tie-broken
    arbitrarily) becomes the response record, and the others become revisit records that refer to
    it. Empty input produces a directory with no archives.

    Each record is a separate gzip member. Spark's writer commits the files, so failed or
    repeated tasks leave no partial or duplicate output.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                records = batch[start : start + _BATCH_ROWS].to_pylist()
                yield pa.record_batch(
                    {"member": [_gzip_without_last_byte(record) for record in records]}
                )

    compressed = _deduplicate_captures(captures, least_bytes).mapInArrow(
        compress_records, "member binary"
    )
    writer = compressed.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )

    files = Folder(captures.sparkSession, output_dir)
    for name in files.names():
        if name.endswith(".txt"):
            files.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a directory.

    Each task holds one raw file in memory and decompresses it a few megabytes at a time. If
    ``payloads`` is false, payloads are still verified against their digests but returned as null.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in read_records(content.as_py()):
                buffer.append(record if payloads else record | {"payload": None})
                buffered_bytes += record.get("payload_bytes", 0)
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir)
        .select("content")
        .mapInArrow(parse_records, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and ``refers_to`` page id from the response with its digest.

    If several responses match, the one with the smallest page id is used. Revisits with no
    matching response in ``records`` keep nulls. Only payloads referenced by a revisit are
    shuffled, provided their digests are few enough to broadcast.
    """
    records = written(records.drop("refers_to"))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")

    referenced_digests = broadcast_if_small(
        revisits.select("payload_digest").distinct()
    )
    candidates = responses.join(
        referenced_digests, "payload_digest", "left_semi"
    ).selectExpr(
        "payload_digest",
        "payload_bytes",
        "payload",
        "page_id AS refers_to",
        "~page_id AS rank",
    )
    originals = last_per_key(
        candidates, ["payload_digest"], ["rank", "payload_bytes"]
    ).drop("rank")
    resolved = attach(revisits, originals, ["payload_digest"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def _deduplicate_captures(captures: DataFrame, least_bytes: int) -> DataFrame:
    """Split captures into response and revisit records.

    The split uses only headers, and revisit records never carry a payload.
    """
    binary_cols = [
        to_utf8_bytes(col_name).alias(col_name) for col_name in ("http_head", "payload")
    ]
    digest = F.unhex(F.sha1(to_utf8_bytes("payload"))).alias("digest")
    hashed_captures = captures.select("page_id", "url", "date", *binary_cols, digest)
    eligible = hashed_captures.where(F.length("payload") >= least_bytes)
    headers = written(
        eligible.drop("payload").withColumn("record_id", _new_record_id())
    )

    header_cols = ["page_id", "url", "date", "http_head", "record_id"]
    first_capture = F.min(F.struct(F.isnull("page_id"), *header_cols))
    groups = headers.groupBy("digest").agg(
        first_capture.alias("original"), F.count("*").alias("captures")
    )
    duplicate_groups = materialize_narrow(groups.where("captures > 1"))
    duplicate_digests = broadcast_if_small(duplicate_groups.select("digest"))

    passthrough = anti_join(hashed_captures, duplicate_digests, ["digest"], unique=True)
    deduplicated = (
        hashed_captures.join(duplicate_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.first("payload").alias("payload"))
        .join(duplicate_groups, "digest")
        .select("digest", "payload", *(f"original.{name}" for name in header_cols))
    )
    responses = passthrough.withColumn("record_id", _new_record_id()).unionByName(
        deduplicated
    )
    revisits = (
        attach(headers, duplicate_groups, ["digest"], "inner")
        .where("record_id != original.record_id")
        .selectExpr(
            *headers.columns,
            "'revisit' AS record_type",
            "original.record_id AS refers_to_record",
            "original.url AS refers_to_url",
            "original.date AS refers_to_date",
        )
    )
    responses = responses.withColumn("record_type", F.lit("response"))
    return responses.unionByName(revisits, allowMissingColumns=True)


def _new_record_id() -> Column:
    return F.format_string("<urn:uuid:%s>", F.uuid())


def _gzip_without_last_byte(record: dict) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. At 16 MiB or more
    that byte may be nonzero, in which case an empty member is appended.
    """
    member = gzip.compress(serialize_record(record), _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
