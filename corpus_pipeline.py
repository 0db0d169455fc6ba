"""From raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import pack_columns, unpack_columns
from tillbook.llm.corpus import (
    read_table,
    build_default_mix,
    load_default_piece_model,
    configure_arrow_batch_size,
)
from tillbook.llm.mixing import repeat_copies
from tillbook.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillbook.llm.personal_data import bootstrap_tagger, mask_pii
from tillbook.llm.pieces import round_trip
from tillbook.llm.quality import drop_low_quality, train_quality_model
from tillbook.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using hard rules and a ``labels.quality`` model."""
    configure_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest id in each near-duplicate cluster.

    Texts with no words are never considered near-duplicates and are retained.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, words=5))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Null text stays null."""
    configure_arrow_batch_size(spark)
    packed_df = pack_columns(
        docs, before=F.col("text"), after=mask_pii("text", bootstrap_tagger(docs))
    )
    masked_row = F.col("row").withField("text", F.col("after"))
    if "n_chars" in docs.columns:
        n_chars = F.length("after").cast(docs.schema["n_chars"].dataType)
        masked_row = masked_row.withField("n_chars", n_chars)
    output_row = F.when(F.col("before") != F.col("after"), masked_row).otherwise(
        F.col("row")
    )
    return unpack_columns(packed_df.withColumn("row", output_row))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the default source mix, emitting each zero, one or two times.

    Copies keep their id. A null source forms its own group, and null text counts as zero words.
    """
    required_columns = {name: F.col(name) for name in ("doc_id", "source", "text")}
    return unpack_columns(
        repeat_copies(build_default_mix(pack_columns(docs, **required_columns)))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``ids``, ``n_tokens`` and a ``round_trip`` success flag.

    Null text is treated as empty and encodes to just the end-of-sequence id.
    """
    configure_arrow_batch_size(spark)
    encoded_df = pack_columns(
        docs, coded=round_trip("text", load_default_piece_model(spark))
    )
    token_columns = {
        "ids": F.col("coded.ids"),
        "n_tokens": F.size("coded.ids").cast("bigint"),
        "round_trip": F.col("coded.text") == F.coalesce("row.text", F.lit("")),
    }
    return unpack_columns(encoded_df.withColumns(token_columns), *token_columns).drop(
        "text"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mix", mix_to_target_weights),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
