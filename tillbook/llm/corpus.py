"""Corpus table access and default settings shared by the built-in queries and pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.mixing import assign_round_robin_weights, mix_sources
from tillbook.llm.piece_model import PieceModel, read_piece_model

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WEIGHT_CYCLE = [3.0, 1.0, 2.0]
_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, by the executor and by its Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def build_default_mix(docs: DataFrame) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 3, 1 and 2."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, _WEIGHT_CYCLE), scale=1.5, most_repeats=2
    )


def load_default_piece_model(
    spark: SparkSession, model_dir: str | None = None
) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return read_piece_model(spark, f"{model_dir}/{_PIECE_MODEL_FILE}")
