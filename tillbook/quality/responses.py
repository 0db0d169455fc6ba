"""Data quality checks on the content and date coverage of landed responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.text import is_non_empty
from tillbook.periods import DEFAULT_CHUNK_DAYS
from tillbook.plans import layouts
from tillbook.plans.landed import ARRIVAL_ORDER, parse_responses, explode_response_rows
from tillbook.plans.sales import DISCOUNT_KEY
from tillbook.season import CLOSED_DAYS
from tillbook.sources.bodies import HTTP_OK, with_elements
from tillbook.sources.source import Source

_FEED_KEY = ("server_name", "report", "delivery_type")


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, null and missing values per report and field to detect schema drift."""
    parsed_df = with_elements(Source(spark, data_dir).read("report_responses"))
    # Add a sentinel entry with a null key to each row so the same pass counts the report's rows.
    sentinel_entry = F.expr("array(named_struct('key', string(NULL), 'value', ''))")
    distinct_entries = F.transform(
        F.array_distinct(F.map_keys("element")),
        lambda name: F.struct(name.alias("key"), F.col("element")[name].alias("value")),
    )
    field_stats_df = (
        parsed_df.select(
            "report", "response_id", F.explode("elements").alias("element")
        )
        .select(
            "report",
            "response_id",
            F.inline(F.concat(distinct_entries, sentinel_entry)),
        )
        .groupBy("report", F.col("key").alias("field"))
        .agg(
            F.count("value").alias("rows_filled"),
            F.count_if(F.isnull("value")).alias("rows_null"),
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
        )
    )
    sentinel_count = F.when(F.isnull("field"), F.col("rows_filled"))
    report_row_count = F.max(sentinel_count).over(Window.partitionBy("report"))
    return field_stats_df.select(
        "report",
        "field",
        "rows_filled",
        "rows_null",
        (report_row_count - F.col("rows_filled") - F.col("rows_null")).alias(
            "rows_absent"
        ),
        "first_response_id",
        "last_response_id",
    ).filter("field IS NOT NULL")


def response_first_rows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Preview the first ``count`` rows of each stock response, as received."""
    parsed_df = parse_responses(
        Source(spark, data_dir).read("report_responses"), layouts.STOCK
    )
    preview_df = parsed_df.withColumn("elements", F.slice("elements", 1, count))
    return explode_response_rows(preview_df, layouts.STOCK).select(
        *ARRIVAL_ORDER,
        "department",
        "oper_day",
        "product_num",
        "document",
        "transaction_type",
        F.col("amount").alias("turnover"),
    )


def discount_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a discount response, which cause the load to reject it."""
    parsed_df = parse_responses(
        Source(spark, data_dir).read("report_responses"), layouts.DISCOUNT
    )
    return (
        explode_response_rows(parsed_df, layouts.DISCOUNT)
        .filter(is_non_empty("department") & F.isnotnull("oper_day"))
        .groupBy("response_id", *DISCOUNT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .filter("row_count > 1")
    )


def backfill_gap_chunks(
    spark: SparkSession,
    data_dir: str,
    through: date = CLOSED_DAYS.last,
    chunk_days: int = DEFAULT_CHUNK_DAYS,
) -> DataFrame:
    """Split each feed's date ranges with no successful pull into chunks to backfill."""
    gaps_df = find_coverage_gaps(
        Source(spark, data_dir).read("report_responses"), through
    )
    chunk_starts = F.sequence("gap_from", "gap_to", F.lit(timedelta(days=chunk_days)))
    return gaps_df.withColumn("chunk_from", F.explode(chunk_starts)).select(
        *_FEED_KEY,
        F.row_number()
        .over(Window.partitionBy(*_FEED_KEY).orderBy("chunk_from"))
        .alias("chunk_no"),
        "chunk_from",
        F.least(F.date_add("chunk_from", chunk_days - 1), "gap_to").alias("chunk_to"),
    )


def find_coverage_gaps(responses_df: DataFrame, through: date) -> DataFrame:
    """Find gaps in each feed's date coverage, starting from its earliest requested day.

    Pulls are pre-aggregated to one row per feed and start date, so each window partition has at
    most one row per calendar day.
    """
    is_end_inclusive = F.col("report").isin(
        [layout.report for layout in layouts.LAYOUTS if layout.includes_date_to]
    )
    last_requested_day = F.when(is_end_inclusive, F.col("date_to")).otherwise(
        F.date_sub("date_to", 1)
    )
    has_coverage = (F.col("http_status") == HTTP_OK) & (
        last_requested_day >= F.col("date_from")
    )
    feed_window = Window.partitionBy(*_FEED_KEY).orderBy("date_from")
    return (
        responses_df.groupBy(*_FEED_KEY, "date_from")
        .agg(F.max(F.when(has_coverage, last_requested_day)).alias("reach"))
        .withColumn("is_first", F.row_number().over(feed_window) == 1)
        .filter("is_first OR reach IS NOT NULL")
        .select(
            *_FEED_KEY,
            F.greatest(
                F.date_add(F.max("reach").over(feed_window), 1), "date_from"
            ).alias("gap_from"),
            F.least(
                F.date_sub(F.lead("date_from").over(feed_window), 1), F.lit(through)
            ).alias("gap_to"),
        )
        .filter("gap_from <= gap_to")
    )
