"""Validate landed responses and ingest them into raw tables or quarantine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.landed import get_unprocessed_responses
from tillbook.plans.landed import parse_responses, explode_response_rows
from tillbook.plans.layouts import LAYOUTS
from tillbook.session import checkpoint_rows, run_concurrently
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.bodies import ERROR_VERDICTS, with_row_count
from tillbook.sources.source import Source
from tillbook.targets import build_response_table_spec

VERDICTS = build_response_table_spec("response_verdicts")
QUARANTINE = build_response_table_spec("response_quarantine")
RAW_TABLES = {
    layout.report: build_response_table_spec(
        f"raw_{layout.report}", "position", rebalance=False
    )
    for layout in LAYOUTS
}


def ingest_responses(responses: DataFrame, warehouse: Warehouse) -> None:
    """Ingest new responses read from the source table or by ``read_response_files``.

    Each report's rows are cast and written to its raw table without deduplication or filtering.
    Failed and malformed responses are quarantined with their bodies. The validation verdicts are
    written last and mark the responses as processed.
    """
    verdict_table = warehouse.table(VERDICTS)
    responses = get_unprocessed_responses(responses, verdict_table)

    is_error = F.col("verdict").isin(*ERROR_VERDICTS)
    verdicts = checkpoint_rows(
        with_row_count(responses).withColumn("body", F.when(is_error, F.col("body")))
    )
    outputs = {
        RAW_TABLES[layout.report]: explode_response_rows(
            parse_responses(responses, layout), layout
        )
        for layout in LAYOUTS
    }
    outputs[QUARANTINE] = verdicts.filter(is_error).drop("row_count")
    run_concurrently(
        warehouse.spark,
        {
            spec.name: partial(warehouse.table(spec).upsert, df)
            for spec, df in outputs.items()
        },
    )
    summary = verdicts.select("response_id", "report", "verdict", "row_count")
    verdict_table.upsert(summary, staged=True)


def response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed responses and return the validation verdict and row count of each."""
    warehouse = Warehouse.scratch(spark)
    ingest_responses(Source(spark, data_dir).read("report_responses"), warehouse)
    return warehouse.table(VERDICTS).read()
