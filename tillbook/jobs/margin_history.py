"""SCD Type 2 history of each site-day's margin metrics, as restated by later fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import is_non_empty
from tillbook.jobs.landed import get_unprocessed_responses
from tillbook.operators.joins import having_match
from tillbook.operators.pick import last_per_key
from tillbook.operators.running import with_running_aggregate
from tillbook.plans import layouts
from tillbook.plans.landed import ARRIVAL_ORDER, parse_responses, explode_response_rows
from tillbook.plans.sales import SALES_METRICS, SITE_DAY
from tillbook.session import checkpoint_rows
from tillbook.sinks.layout import CalendarPartitioning, TableSpec
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import build_response_table_spec

HISTORY = TableSpec(
    "margin_history", (*SITE_DAY, "version"), CalendarPartitioning("oper_day", "month")
)

_REPORTED_MARGINS = TableSpec(
    "margin_statements", (*SITE_DAY, "response_id"), HISTORY.partitioning
)
_PROCESSED_RESPONSES = build_response_table_spec("margin_history_responses")
_RESPONSES_PER_BUCKET = 100_000


def extend_history(responses: DataFrame, warehouse: Warehouse) -> None:
    """Merge new responses into the version history of the affected site-days.

    A newer response never changes a closed version. A late-arriving response is ordered by its
    id, which can only add versions or shift their start times.
    """
    processed_table = warehouse.table(_PROCESSED_RESPONSES)
    margins_table = warehouse.table(_REPORTED_MARGINS)
    responses = get_unprocessed_responses(
        responses.filter(F.col("report") == layouts.MARGIN.report), processed_table
    )
    new_margins = checkpoint_rows(_extract_reported_margins(responses))
    margins_table.upsert(new_margins, staged=True)
    affected_margins = checkpoint_rows(
        having_match(margins_table.read_beside(new_margins), new_margins, SITE_DAY)
    )
    warehouse.table(HISTORY).upsert(_build_versions(affected_margins))
    processed_table.upsert(responses.select("response_id"))


def _extract_reported_margins(responses: DataFrame) -> DataFrame:
    """Return one row of margin metrics per response and site-day."""
    parsed_df = parse_responses(
        responses.filter("delivery_type = 'ALL'"), layouts.MARGIN
    )
    valid_df = (
        explode_response_rows(parsed_df, layouts.MARGIN)
        .filter(
            is_non_empty("department")
            & F.isnotnull("oper_day")
            & F.isnull("unreadable_field")
        )
        .selectExpr(
            *SITE_DAY, *SALES_METRICS, *ARRIVAL_ORDER, "fetched_at AS valid_from"
        )
    )
    return last_per_key(valid_df, ["response_id", *SITE_DAY], ["position"]).drop(
        "position"
    )


def _build_versions(margins: DataFrame) -> DataFrame:
    """Build a numbered version for each change in metrics, valid until the next change."""
    asc_window = _window_args(F.col("response_id"))
    desc_window = _window_args(-F.col("response_id"))
    metrics = F.struct(*SALES_METRICS)
    response_metrics = F.struct("response_id", metrics.alias("figures"))
    lagged_df = with_running_aggregate(
        margins, "previous", F.max, response_metrics, before=True, **asc_window
    )
    changes = checkpoint_rows(
        lagged_df.filter(~metrics.eqNullSafe(F.col("previous.figures")))
    )

    versions = with_running_aggregate(changes, "version", F.sum, F.lit(1), **asc_window)
    version_start = F.struct("response_id", "valid_from")
    return with_running_aggregate(
        versions, "next", F.min, version_start, before=True, **desc_window
    ).selectExpr(
        *SITE_DAY,
        "int(version)",
        *SALES_METRICS,
        "valid_from",
        "next.valid_from AS valid_to",
    )


def _window_args(sort_key: Column) -> dict:
    return {
        "group": SITE_DAY,
        "order": sort_key,
        "slot": F.floor(sort_key / _RESPONSES_PER_BUCKET),
    }


def margin_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each site-day's landed margin metrics with its validity interval."""
    warehouse = Warehouse.scratch(spark)
    extend_history(Source(spark, data_dir).read("report_responses"), warehouse)
    return warehouse.table(HISTORY).read()
