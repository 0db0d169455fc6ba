"""Exact substring deduplication across a corpus, using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so one is built per partition. Texts are
split into segments bucketed by content alone, so identical substrings land in the same partition.
A bucket with a single occurrence cannot contain a repeat, so its content is never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import TextBlock, to_utf8_bytes
from tillbook.llm.columns import pack_columns, unpack_columns
from tillbook.llm.stretches import minimizer_segments
from tillbook.llm.suffix_array import repeated_window_mask, window_start_mask
from tillbook.operators.columns import let
from tillbook.operators.joins import attach, broadcast_if_small, having_match, anti_join
from tillbook.session import written

_PARTITION_BYTES = 2**18
_NARROWING = 12


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, *, crowded_from: int = 4096
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte window that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``spans`` (the removed ranges
    as ``start`` and exclusive ``end``, in UTF-8 bytes) and ``remaining``, which is binary because
    a span may split a character. Null text is treated as empty. Each row is a separate document
    regardless of id, so duplicate rows of at least ``length`` bytes have all their text removed.
    The result is exact for texts of any length.
    Empty input returns an empty DataFrame. Existing columns with the same names are overwritten.

    Skewed buckets with at least ``crowded_from`` distinct segments, e.g. from boilerplate, are
    split into finer buckets. This bounds task memory and doesn't change the result.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = pack_columns(docs, content=to_utf8_bytes("text"), copies=F.lit(1))
    repeats = _find_repeated_spans(
        texts.drop("row"), length, length * 3 // 4, crowded_from
    )
    runs = repeats.groupBy("owner").agg(
        F.collect_set(F.struct("start", "end")).alias("runs")
    )
    spans = written(
        runs.select(
            "owner", let(F.sort_array("runs"), _merge_overlapping_runs).alias("spans")
        )
    )

    keyed_texts = texts.withColumn("owner", _digest("content"))
    joined = attach(keyed_texts, broadcast_if_small(spans), ["owner"])
    deduplicated = joined.withColumn(
        "spans", F.coalesce("spans", F.array())
    ).withColumns(
        {
            "n_bytes": F.length("content").cast("bigint"),
            "n_removed": F.expr(
                "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)"
            ),
            "remaining": let(F.col("content"), _remove_spans),
        }
    )
    return unpack_columns(deduplicated, "n_bytes", "n_removed", "spans", "remaining")


def _find_repeated_spans(
    texts: DataFrame, length: int, ngram_count: int, crowded_from: int
) -> DataFrame:
    """Return the repeats (``owner``, ``start``, ``end``) in ``texts`` (``content``, ``copies``).

    ``owner`` is the content digest. A window's bucket is the minimum of its ``ngram_count`` n-gram
    hashes. A lower count means longer n-grams and therefore finer buckets.
    """
    segments = written(_get_candidate_segments(texts, length, length - ngram_count + 1))
    distinct = written(
        segments.groupBy("bucket", "content").agg(F.sum("copies").alias("copies"))
    )

    skewed_buckets = written(
        distinct.groupBy("bucket").count().filter(F.col("count") >= crowded_from)
    )
    if ngram_count == 1 or skewed_buckets.isEmpty():
        repeats = _find_repeats_by_suffix_array(distinct, length)
    else:
        skewed_buckets = broadcast_if_small(skewed_buckets)
        non_skewed = anti_join(distinct, skewed_buckets, ["bucket"], unique=True)
        skewed = having_match(distinct, skewed_buckets, ["bucket"], unique=True).drop(
            "bucket"
        )
        skewed_repeats = _find_repeated_spans(
            skewed, length, max(ngram_count // _NARROWING, 1), crowded_from
        )
        repeats = _find_repeats_by_suffix_array(non_skewed, length).unionByName(
            skewed_repeats
        )

    offsets = segments.select("owner", "offset", _digest("content").alias("piece"))
    joined = attach(
        offsets, repeats.withColumnRenamed("owner", "piece"), ["piece"], "inner"
    )
    return joined.selectExpr("owner", "offset + start AS start", "offset + end AS end")


def _get_candidate_segments(
    texts: DataFrame, length: int, ngram_size: int
) -> DataFrame:
    """Return segments whose bucket occurs more than once, shuffling only hashes to find them.

    A hash collision between two texts is harmless: it only adds a few extra candidates.
    """
    texts = texts.filter(F.length("content") >= length).withColumn(
        "hash", F.xxhash64("content")
    )
    segments_col = minimizer_segments("content", length, ngram_size).alias("cut")
    text_buckets = written(
        texts.select("hash", "copies", segments_col).select(
            "hash", "copies", "cut.bucket", "cut.echoes"
        )
    )
    exploded = text_buckets.select(
        "*", F.posexplode("bucket").alias("number", "own")
    ).selectExpr(
        "hash", "number", "own AS bucket", "copies + int(echoes[number]) AS occurrences"
    )
    bucket_counts = exploded.groupBy("bucket").agg(
        F.sum("occurrences").alias("occurrences")
    )
    candidates = written(
        having_match(
            exploded, bucket_counts.filter("occurrences > 1"), ["bucket"], unique=True
        )
        .groupBy("hash")
        .agg(F.collect_set("number").alias("numbers"))
    )
    return (
        attach(texts, broadcast_if_small(candidates), ["hash"], "inner")
        .select("content", "copies", "numbers", segments_col)
        .select(
            _digest("content").alias("owner"),
            "copies",
            F.transform(
                "numbers", lambda index: _segment_struct(F.col("cut")[index])
            ).alias("pieces"),
        )
        .select("owner", "copies", F.inline("pieces"))
    )


def _segment_struct(segment: Column) -> Column:
    content = F.substring("content", segment["start"] + 1, segment["size"]).alias(
        "content"
    )
    return F.struct(
        segment["start"].alias("offset"), segment["bucket"].alias("bucket"), content
    )


def _find_repeats_by_suffix_array(segments: DataFrame, length: int) -> DataFrame:
    """Partition distinct segments by bucket and find repeats with a suffix array per partition."""

    def search_partition(partition: pa.Table) -> pa.Table:
        block = TextBlock.of(partition["content"].combine_chunks())
        duplicated = (partition["copies"].to_numpy() > 1).repeat(
            block.sizes
        ) & window_start_mask(block, length)
        starts, ends = block.runs(repeated_window_mask(block, length) | duplicated)
        rows = block.owners(starts)
        return pa.table(
            {
                "owner": partition["owner"].take(rows),
                "start": (starts - block.bounds[rows]).astype(np.int32),
                "end": (ends - block.bounds[rows] + length - 1).astype(np.int32),
            }
        )

    n_partitions = segments.count() * length // _PARTITION_BYTES + 1
    partitioned = segments.withColumns(
        {
            "part": F.pmod(F.xxhash64("bucket"), F.lit(n_partitions)),
            "owner": _digest("content"),
        }
    )
    return partitioned.groupBy("part").applyInArrow(
        search_partition, "owner binary, start int, end int"
    )


def _digest(content: str) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Both starts and ends must be in ascending order."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run["start"] > F.get(runs, i - 1)["end"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1)
        | (run["end"] < F.get(runs, i + 1)["start"]),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(content: Column) -> Column:
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length(content))
    remaining = F.zip_with(
        starts, ends, lambda a, b: F.substring(content, a + 1, b - a).cast("string")
    )
    return F.array_join(remaining, "").cast("binary")
