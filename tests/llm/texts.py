"""Synthetic texts and small DataFrames for testing the corpus operators."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke mi no ru sa te vi lo é ün th ch ing or al".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "\x00nul\x00 bytes\x00",
    "no\u00a0break\u2003em\u0085next",
    "漢字かな交じり文 😀👍🏽 e\u0301 İſK",
    "line\n\nline\r\nline\n \nline",
    "a" * 3000,
    "the " * 700,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row fields key size rank stack bucket owner content hash digest kept score".split()
)


def words(count: int, seed: object) -> list[str]:
    rng = Random(repr(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count: int, seed: object) -> str:
    """Generate ``count`` words split into lines.

    The same seed produces the same text; different seeds produce unrelated texts.
    """
    separators = (".\n" if n % 17 == 16 else " " for n in range(count))
    return "".join(map(str.__add__, words(count, seed), separators)).rstrip()


def table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions from rows and a flat DDL schema."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
    }
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], arrow_types[type_name])
        for i, (name, type_name) in enumerate(fields)
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return table(spark, "doc_id bigint, text string", list(zip(ids, texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def assert_input_columns_preserved(
    result_df: DataFrame, *, replaced: Sequence[str] = ()
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {
        name for name in [*CONFLICTING_COLUMNS, "dotted.name"] if row[name] != "mine"
    } == set(replaced)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0] or 0))
