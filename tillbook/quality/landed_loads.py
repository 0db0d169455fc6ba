"""Audit and reconciliation checks for loads of landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from tillbook.functions.text import is_non_empty
from tillbook.jobs.landed import LANDED_LOADS, get_unprocessed_responses
from tillbook.operators.joins import attach, having_match
from tillbook.operators.merge import UpdateColumns, additive_updates
from tillbook.operators.pick import last_per_key
from tillbook.operators.running import with_running_aggregate
from tillbook.plans import layouts
from tillbook.plans.landed import (
    get_accepted_rows,
    validate_responses,
    parse_responses,
    explode_response_rows,
    with_rejection_reason,
)
from tillbook.plans.sales import SITE_DAY, SITE_HOUR
from tillbook.plans.stock import DOCUMENT_KEY
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import build_response_table_spec

HOURLY_AUDIT = build_response_table_spec("orders_hourly_audit")

_WRITTEN_KEYS_TABLE = TableSpec(
    "orders_hourly_keys",
    (*SITE_HOUR, "response_id"),
    CalendarPartitioning("oper_day", "week"),
)
_IMMUTABLE_COLUMNS = "accepted", "rows_read", "rows_dropped", "rows_overwritten"
_ADJUST_KEY_COUNTS = UpdateColumns(
    {name: f"old.{name}" for name in _IMMUTABLE_COLUMNS}
    | additive_updates("keys_inserted", "keys_updated")
)
_RESPONSES_PER_SLOT = 10_000


def audit_hourly_load(responses_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert one row of load metrics per hourly response, as if all were loaded in order.

    Only new responses are parsed, and key lookups are limited to their weekly partitions. If a
    late-arriving response is the earliest for a key, the insert previously attributed to another
    response is reclassified as an update.
    """
    audit_table = warehouse.table(HOURLY_AUDIT)
    key_table = warehouse.table(_WRITTEN_KEYS_TABLE)
    responses_df = get_unprocessed_responses(
        responses_df.filter(F.col("report") == layouts.HOURLY.report), audit_table
    )
    validated_df = checkpoint_rows(validate_responses(responses_df, layouts.HOURLY))
    keys_df = checkpoint_rows(
        get_accepted_rows(validated_df).select(*_WRITTEN_KEYS_TABLE.key).distinct()
    )
    key_table.upsert(keys_df, staged=True)

    audited_df = audit_table.read() if audit_table.exists() else keys_df.limit(0)
    existing_keys_df = having_match(
        key_table.read_beside(keys_df), audited_df, ["response_id"], unique=True
    )
    first_responses_df = attach(
        _first_response_per_key(keys_df, "new"),
        _first_response_per_key(existing_keys_df, "old"),
        SITE_HOUR,
    )
    first_responses_df = checkpoint_rows(
        first_responses_df.filter("old IS NULL OR new < old")
    )
    insert_counts_df = first_responses_df.groupBy(
        F.col("new").alias("response_id")
    ).agg(F.count("*").alias("inserted"))
    write_counts_df = keys_df.groupBy("response_id").agg(F.count("*").alias("written"))
    new_audit_df = (
        validated_df.join(write_counts_df, "response_id", "left")
        .join(insert_counts_df, "response_id", "left")
        .fillna(0, ["written", "inserted"])
        .selectExpr(
            "response_id",
            "refusal IS NULL AS accepted",
            "rows_read",
            "rows_read - rows_kept AS rows_dropped",
            "rows_kept - written AS rows_overwritten",
            "inserted AS keys_inserted",
            "written - inserted AS keys_updated",
        )
    )
    corrections_df = (
        first_responses_df.filter("old IS NOT NULL")
        .groupBy(F.col("old").alias("response_id"))
        .agg((-F.count("*")).alias("keys_inserted"), F.count("*").alias("keys_updated"))
    )
    audit_table.upsert(
        new_audit_df.unionByName(corrections_df, allowMissingColumns=True),
        _ADJUST_KEY_COUNTS,
    )


def _first_response_per_key(keys_df: DataFrame, output_col: str) -> DataFrame:
    return keys_df.groupBy(*SITE_HOUR).agg(F.min("response_id").alias(output_col))


def landed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, deduplicated, inserted and updated for each hourly response."""
    warehouse = Warehouse.scratch(spark)
    audit_hourly_load(Source(spark, data_dir).read("report_responses"), warehouse)
    return warehouse.table(HOURLY_AUDIT).read()


def landed_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected responses with their rejection reasons so they can be requested again."""
    responses_df = with_rejection_reason(
        Source(spark, data_dir).read("report_responses")
    )
    return responses_df.filter("refusal IS NOT NULL").select(
        "response_id", "report", "refusal"
    )


def landed_report_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue mismatches per site and day between the hourly and discount tables.

    Both tables cover the same orders, so their totals should reconcile.
    """
    responses_df = Source(spark, data_dir).read("report_responses")
    hourly_df, discount_df = (
        LANDED_LOADS[report]
        .rows(responses_df)
        .groupBy(*SITE_DAY)
        .agg(sum_money("revenue").alias(f"{report}_revenue"))
        for report in ("hourly", "discount")
    )
    status = (
        F.when(F.isnull("discount_revenue"), "hourly_only")
        .when(F.isnull("hourly_revenue"), "discount_only")
        .otherwise("differs")
    )
    difference = zero_if_null("hourly_revenue") - zero_if_null("discount_revenue")
    return (
        hourly_df.join(discount_df, list(SITE_DAY), "full_outer")
        .filter("hourly_revenue IS DISTINCT FROM discount_revenue")
        .select(
            *SITE_DAY,
            status.alias("status"),
            "hourly_revenue",
            "discount_revenue",
            difference.cast(MONEY_TYPE).alias("difference"),
        )
    )


def stock_vanished_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are missing from a later pull of their day but remain in the target."""
    responses_df = Source(spark, data_dir).read("report_responses")
    stock_rows_df = explode_response_rows(
        parse_responses(responses_df, layouts.STOCK), layouts.STOCK
    )
    occurrence_cols = ("server_name", *DOCUMENT_KEY, "oper_day", "response_id")
    stock_rows_df = checkpoint_rows(
        stock_rows_df.select(*occurrence_cols, "date_from", "date_to")
    )

    last_seen_df = last_per_key(
        stock_rows_df.filter(is_non_empty("document")).select(*occurrence_cols),
        ["server_name", *DOCUMENT_KEY],
        ["response_id", "oper_day"],
    )
    join_keys = ["server_name", "oper_day", "response_id"]
    return attach(
        last_seen_df, _find_next_pulls(stock_rows_df), join_keys, "inner"
    ).withColumnsRenamed(
        {"response_id": "last_response_id", "next_pull": "missing_response_id"}
    )


def _find_next_pulls(stock_rows_df: DataFrame) -> DataFrame:
    """For each day present in a response, find the same server's next pull covering that day."""
    response_days_df = checkpoint_rows(
        stock_rows_df.select(
            "server_name", "response_id", "date_from", "date_to", "oper_day"
        ).distinct()
    )
    # Only days that have rows matter, so clamp each requested range to the observed date range.
    min_day, max_day = map(
        F.lit, response_days_df.agg(F.min("oper_day"), F.max("oper_day")).first()
    )
    range_start = F.greatest("date_from", min_day)
    range_end = F.least(F.date_sub("date_to", 1), max_day)
    requested_days_df = (
        response_days_df.filter(min_day.isNotNull() & (range_start <= range_end))
        .drop("oper_day")
        .distinct()
        .select(
            "server_name",
            F.explode(F.sequence(range_start, range_end)).alias("oper_day"),
            F.col("response_id").alias("pull"),
        )
    )
    returned_days_df = response_days_df.filter("oper_day IS NOT NULL").select(
        "server_name", "oper_day", "response_id"
    )
    # Sort by descending response ID so each returned day's running minimum covers all later pulls.
    sort_key = -F.coalesce("pull", F.col("response_id") + 1)
    return (
        with_running_aggregate(
            requested_days_df.unionByName(returned_days_df, allowMissingColumns=True),
            "next_pull",
            F.min,
            F.col("pull"),
            group=["server_name", "oper_day"],
            order=sort_key,
            slot=F.floor(sort_key / _RESPONSES_PER_SLOT),
        )
        .filter("pull IS NULL AND next_pull IS NOT NULL")
        .drop("pull")
    )
