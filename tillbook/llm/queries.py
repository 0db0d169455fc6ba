"""Predefined reports that each apply one operator to a corpus, given its table directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.archives import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tillbook.llm.corpus import (
    read_table,
    build_default_mix,
    load_default_piece_model,
    configure_arrow_batch_size,
)
from tillbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tillbook.llm.personal_data import bootstrap_tagger, detect_pii_spans
from tillbook.llm.personal_patterns import KINDS
from tillbook.llm.pieces import round_trip
from tillbook.llm.quality import train_quality_model, with_quality
from tillbook.llm.repeats import remove_repeated_substrings
from tillbook.llm.toxicity import train_toxicity_model, with_toxicity
from tillbook.llm.url_filter import with_url_verdict
from tillbook.session import new_scratch_path

_URL_RULES = """
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
    AS rules (verdict, host, path)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words the default mix samples per document, and its source's target."""
    mixed = build_default_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdict(pages, spark.sql(_URL_RULES)).drop("url")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, quality score and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; report removal counts and a digest of what remains."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    configure_arrow_batch_size(spark)
    round_trip_col = round_trip("text", load_default_piece_model(spark)).alias("coded")
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip_col
    )
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new scratch directory, then read back each page's record."""
    archive_dir = new_scratch_path(spark)
    pages = read_table(spark, data_dir, "pages")
    write_archives(
        pages_to_captures(pages, datetime.now(timezone.utc)), archive_dir, least_bytes=0
    )
    records = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    detected = docs.select(
        "doc_id", detect_pii_spans("text", bootstrap_tagger(docs)).alias("found")
    )
    count_exprs = [
        f"bigint(size(filter(found, span -> span.by_pattern AND span.kind = '{kind}'))) AS n_{kind}"
        for kind in KINDS
    ]
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    return detected.select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_listed(pattern_spans), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
