"""Load report responses from franchise servers into the same tables as company-owned sites.

Fetches overlap, so keys repeat across responses and are deduplicated by highest response id. A
single aggregation handles any number of responses, instead of one upsert per response. Stored rows
keep their response id, so the result does not depend on the order in which responses land.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import targets
from tillbook.functions.numbers import zero_if_null
from tillbook.operators.counting import RowCounts
from tillbook.operators.filters import all_of
from tillbook.operators.joins import (
    broadcast_if_small,
    having_match,
    filter_to_range_of,
)
from tillbook.operators.merge import (
    MergeRule,
    ReplaceRows,
    UpdateColumns,
    conditional_updates,
)
from tillbook.operators.pick import last_per_key
from tillbook.plans import layouts
from tillbook.plans.crm import CRM_COLUMNS, CRM_KEY
from tillbook.plans.deliveries import FIRST_SEEN_COLUMNS, TIMELINE_COLUMNS, TIMELINE_KEY
from tillbook.plans.landed import ARRIVAL_ORDER, get_accepted_rows, validate_responses
from tillbook.plans.margin import DELIVERY_TYPES, UPDATE_LOADED_TYPES
from tillbook.plans.sales import DISCOUNT_KEY, SALES_METRICS, SITE_DAY, SITE_HOUR
from tillbook.plans.stock import (
    STOCK_COLUMNS,
    STOCK_KEY,
    align_to_stock_table,
    aggregate_by_stock_key,
    nullify_empty_documents,
)
from tillbook.session import checkpoint_rows, run_concurrently
from tillbook.sinks.layout import TableSpec
from tillbook.sinks.table import Table
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

# Track the source of each stored row so that late-arriving responses merge in the right order.
LINEAGE_COLUMNS = (
    *(f"response_id{suffix}" for suffix in DELIVERY_TYPES.values()),
    "first_response_id",
    "position",
    "fetched_at",
)
_DELIVERY_TYPE_COLUMNS = (*SALES_METRICS, "response_id")
_FIRST_SEEN_COLUMNS = (*FIRST_SEEN_COLUMNS, "first_response_id")


def get_unprocessed_responses(
    responses: DataFrame, processed_table: Table
) -> DataFrame:
    """Return the responses whose id is not in ``processed_table``, including late arrivals.

    Only ids are compared, and the range of new ids prunes the scan of the response bodies.
    """
    if not processed_table.exists():
        return responses
    new_ids = checkpoint_rows(
        processed_table.not_stored(responses.select("response_id"))
    )
    candidates = filter_to_range_of(responses, new_ids, "response_id")
    return having_match(
        candidates, broadcast_if_small(new_ids), ["response_id"], unique=True
    )


@dataclass(frozen=True)
class LandedLoad:
    """Load definition for one report. ``winners`` reduces accepted rows to one per target key."""

    layout: layouts.Layout
    target: TableSpec
    winners: Callable[[DataFrame], DataFrame]
    rule: MergeRule = ReplaceRows(version="response_id")

    @property
    def response_log(self) -> TableSpec:
        """Spec of the table that logs each response with its row counts or rejection reason."""
        return targets.build_response_table_spec(f"{self.target.name}_responses")

    def rows(self, responses: DataFrame) -> DataFrame:
        """Return the result of loading ``responses`` into an empty table, without writing it."""
        validated_df = validate_responses(responses, self.layout)
        return self.rule.insert(self.winners(get_accepted_rows(validated_df))).drop(
            *LINEAGE_COLUMNS
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the target table without the ``LINEAGE_COLUMNS``."""
        return warehouse.table(self.target).read().drop(*LINEAGE_COLUMNS)

    def run(self, responses: DataFrame, warehouse: Warehouse) -> dict[str, int]:
        """Load the responses that are not yet in the response log, parsing each body once.

        The log is written last. If a run fails before then, the retry merges the same responses
        again, which is idempotent.
        """
        table = warehouse.table(self.target)
        counts = RowCounts(self.target.name)
        log_table = warehouse.table(self.response_log)
        responses = get_unprocessed_responses(
            responses.filter(F.col("report") == self.layout.report), log_table
        )
        validated_df = checkpoint_rows(
            counts.watch(
                validate_responses(responses, self.layout),
                refused_responses=F.isnotnull("refusal"),
                read=F.col("rows_read"),
                kept=F.col("rows_kept"),
            )
        )
        deduplicated_df = counts.watch(
            self.winners(get_accepted_rows(validated_df)), written=True
        )
        if self.target == targets.STOCK and table.exists():
            deduplicated_df = align_to_stock_table(deduplicated_df, table.read())
        table.upsert(deduplicated_df, self.rule)
        log_table.upsert(validated_df.drop("rows"), staged=True)
        return counts.report()


def _with_fetch_timestamp(rows: DataFrame, column: str = "updated_at") -> DataFrame:
    """Timestamp rows with their fetch time so that reloads are idempotent."""
    return rows.withColumn(column, F.col("fetched_at")).drop(
        "fetched_at", "delivery_type"
    )


def _deduplicate_crm(rows: DataFrame, nulls_equal: bool) -> DataFrame:
    rows = _with_fetch_timestamp(rows, "loaded_at")
    if nulls_equal:
        return last_per_key(rows, CRM_KEY, ARRIVAL_ORDER)
    has_complete_key = all_of(map(F.isnotnull, CRM_KEY))
    deduplicated_df = last_per_key(
        rows.filter(has_complete_key), CRM_KEY, ARRIVAL_ORDER
    )
    return deduplicated_df.unionByName(rows.filter(~has_complete_key))


def _deduplicate_discounts(rows: DataFrame) -> DataFrame:
    return last_per_key(
        _with_fetch_timestamp(rows), DISCOUNT_KEY, ["response_id"]
    ).drop("position")


def _deduplicate_hourly(rows: DataFrame) -> DataFrame:
    latest_df = last_per_key(
        _with_fetch_timestamp(rows), SITE_HOUR, ARRIVAL_ORDER, _writes=F.count("*")
    )
    return latest_df.drop("position").withColumn("fetched_at", F.col("updated_at"))


def _deduplicate_margin(rows: DataFrame) -> DataFrame:
    arrival_order = F.struct(*ARRIVAL_ORDER)
    metrics = F.struct(*_DELIVERY_TYPE_COLUMNS)
    latest_per_type = (
        F.max_by(metrics, F.when(F.col("delivery_type") == name, arrival_order)).alias(
            f"last{suffix}"
        )
        for name, suffix in DELIVERY_TYPES.items()
    )
    select_exprs = (
        f"last{suffix}.{column} AS {column}{suffix}"
        for suffix in DELIVERY_TYPES.values()
        for column in _DELIVERY_TYPE_COLUMNS
    )
    return (
        rows.groupBy(*SITE_DAY)
        .agg(
            *latest_per_type, F.max_by("fetched_at", arrival_order).alias("updated_at")
        )
        .selectExpr(*SITE_DAY, *select_exprs, "updated_at")
    )


def _deduplicate_stock(rows: DataFrame) -> DataFrame:
    """Keep each key's latest total. Fetches overlap, so amounts are summed per response only."""
    response_totals = aggregate_by_stock_key(
        nullify_empty_documents(_with_fetch_timestamp(rows)),
        "position",
        within=["response_id", "updated_at"],
    )
    latest_df = last_per_key(response_totals, STOCK_KEY, ["response_id"])
    return latest_df.select(*STOCK_COLUMNS, "updated_at", "response_id")


def _deduplicate_timeline(rows: DataFrame) -> DataFrame:
    rows = _with_fetch_timestamp(rows).withColumn(
        "first_response_id", F.col("response_id")
    )
    return last_per_key(
        rows, TIMELINE_KEY, ARRIVAL_ORDER, from_first=_FIRST_SEEN_COLUMNS
    ).drop("position")


def _is_newer_sql(id_template: str = "{}.response_id") -> str:
    """Build a SQL predicate: the incoming id is non-null and the stored id is lower or null."""
    old_id, new_id = (id_template.replace("{}", alias) for alias in ("old", "new"))
    return f"coalesce({new_id} > {old_id}, {new_id} IS NOT NULL)"


def _build_margin_merge_rule() -> UpdateColumns:
    """Version each delivery type by its own response id, and ``updated_at`` by the highest id."""
    id_templates = {
        suffix: f"{{}}.response_id{suffix}" for suffix in DELIVERY_TYPES.values()
    }
    updates = conditional_updates(
        _is_newer_sql(f"greatest({', '.join(id_templates.values())})"), "updated_at"
    )
    for suffix, id_template in id_templates.items():
        updates |= conditional_updates(
            _is_newer_sql(id_template),
            *(name + suffix for name in _DELIVERY_TYPE_COLUMNS),
        )
    return UpdateColumns(updates, UPDATE_LOADED_TYPES.on_insert)


def _build_timeline_merge_rule() -> UpdateColumns:
    latest_updates = conditional_updates(
        _is_newer_sql(), *TIMELINE_COLUMNS, "updated_at", "response_id"
    )
    is_earlier = "new.first_response_id < old.first_response_id"
    return UpdateColumns(
        latest_updates | conditional_updates(is_earlier, *_FIRST_SEEN_COLUMNS)
    )


def build_crm_load(nulls_equal: bool = True) -> LandedLoad:
    """Build the CRM load. Without ``nulls_equal``, rows with a null key column always append."""
    deduplicate = partial(_deduplicate_crm, nulls_equal=nulls_equal)
    return LandedLoad(
        layouts.CRM, targets.CRM, deduplicate, ReplaceRows(nulls_equal, "response_id")
    )


def build_hourly_load(drop_subtotals: bool = False) -> LandedLoad:
    """Build the hourly load. Without ``drop_subtotals``, a subtotal overwrites its hour's row."""
    layout = layouts.HOURLY_WITHOUT_SUBTOTALS if drop_subtotals else layouts.HOURLY
    metrics = "orders_count", "revenue", "discount"
    updates = conditional_updates(
        _is_newer_sql(), *metrics, "response_id", "fetched_at"
    )
    is_replay = "new.response_id = old.response_id AND new._writes = 1"
    rule = UpdateColumns(
        updates
        | {"updated_at": f"IF({is_replay}, old.updated_at, {updates['fetched_at']})"},
        on_insert={"updated_at": "IF(new._writes > 1, new.fetched_at, NULL)"},
    )
    return LandedLoad(layout, targets.HOURLY, _deduplicate_hourly, rule)


LANDED_LOADS = {
    "crm": build_crm_load(),
    "discount": LandedLoad(layouts.DISCOUNT, targets.DISCOUNTS, _deduplicate_discounts),
    "hourly": build_hourly_load(),
    "margin": LandedLoad(
        layouts.MARGIN, targets.MARGIN, _deduplicate_margin, _build_margin_merge_rule()
    ),
    "stock": LandedLoad(layouts.STOCK, targets.STOCK, _deduplicate_stock),
    "timeline": LandedLoad(
        layouts.TIMELINE,
        targets.TIMELINE,
        _deduplicate_timeline,
        _build_timeline_merge_rule(),
    ),
}


def load_all_reports(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load new responses for all reports concurrently; return a cumulative summary per report."""
    steps = {
        name: partial(load.run, responses, warehouse)
        for name, load in LANDED_LOADS.items()
    }
    run_concurrently(warehouse.spark, steps)
    summaries = []
    for report, load in LANDED_LOADS.items():
        log_df = warehouse.table(load.response_log).read()
        target_df = load.read(warehouse)
        summaries += [
            log_df.agg(
                F.lit(report).alias("report"),
                F.count_if(F.isnull("refusal")).alias("responses_loaded"),
                F.count("refusal").alias("responses_refused"),
                zero_if_null(F.sum("rows_read")).alias("rows_read"),
            ),
            target_df.agg(
                F.lit(report).alias("report"),
                *targets.build_control_totals(load.target, target_df),
            ),
        ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return combined_df.groupBy("report").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )


def landed_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's loaded and rejected response counts, row count and control total."""
    responses = Source(spark, data_dir).read("report_responses")
    return load_all_reports(responses, Warehouse.scratch(spark))


def _load_into_warehouse(
    load: LandedLoad, spark: SparkSession, data_dir: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load.run(Source(spark, data_dir).read("report_responses"), warehouse)
    return warehouse


def _load_and_read_table(
    load: LandedLoad, spark: SparkSession, data_dir: str
) -> DataFrame:
    return load.read(_load_into_warehouse(load, spark, data_dir))


def landed_crm_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed CRM responses and return the CRM table."""
    return _load_and_read_table(LANDED_LOADS["crm"], spark, data_dir)


def landed_crm_null_key_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM table, appending rows with a null key column, and return it with lineage."""
    warehouse = _load_into_warehouse(build_crm_load(nulls_equal=False), spark, data_dir)
    return warehouse.table(targets.CRM).read().select(*ARRIVAL_ORDER, *CRM_COLUMNS)


def landed_discount_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses that have no duplicate keys and return the discount table."""
    return _load_and_read_table(LANDED_LOADS["discount"], spark, data_dir)


def landed_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses and return the hourly table. Only updates set ``updated_at``."""
    return _load_and_read_table(LANDED_LOADS["hourly"], spark, data_dir)


def landed_margin_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load total, courier and pickup responses into their own columns; return the margin table."""
    return _load_and_read_table(LANDED_LOADS["margin"], spark, data_dir)


def landed_stock_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each key's total from its latest landed response and return the stock table."""
    return _load_and_read_table(LANDED_LOADS["stock"], spark, data_dir)


def landed_timeline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses whose rows have no missing fields; return the timeline table."""
    return _load_and_read_table(LANDED_LOADS["timeline"], spark, data_dir)
