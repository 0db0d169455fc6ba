"""Stock table jobs: period load, changed-key reload, nightly catch-up and deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import local_timestamp_lit
from tillbook.operators.counting import RowCounts
from tillbook.operators.joins import Listed, having_match, filter_by_values
from tillbook.operators.pick import has_hot_key, last_per_key
from tillbook.periods import DEFAULT_LOOKBACK_DAYS, ONE_DAY, Period, PeriodRule
from tillbook.plans.stock import (
    DOCUMENT_KEY,
    STOCK_COLUMNS,
    STOCK_KEY,
    with_stock_key_columns,
    aggregate_moves,
    align_to_stock_table,
    normalize_turnover_column,
    deduplicate_stock,
)
from tillbook.season import CLOSED_DAYS, LAST_WEEK, OPENING_DAY, TOMORROW
from tillbook.session import checkpoint_rows
from tillbook.sinks.table import Progress
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source
from tillbook.targets import STOCK

STOCK_PERIOD_RULE = PeriodRule(days_back=DEFAULT_LOOKBACK_DAYS)

_LAST_NIGHT_KEY = "last_night"
_SEASON_NIGHTS = Period(OPENING_DAY + ONE_DAY, TOMORROW)


def upsert_stock(
    totals: DataFrame, warehouse: Warehouse, progress: Progress = None
) -> dict[str, int]:
    """Upsert totals by stock key, matching the existing table's turnover column name."""
    table = warehouse.table(STOCK)
    if table.exists():
        totals = align_to_stock_table(totals, table.read())
    counts = RowCounts(STOCK.name)
    totals = counts.watch(
        totals,
        with_document=F.isnotnull("document"),
        without_document=F.isnull("document"),
    )
    table.upsert(warehouse.stamped(totals), progress=progress)
    return counts.report()


def read_stock(warehouse: Warehouse) -> DataFrame:
    return normalize_turnover_column(warehouse.table(STOCK).read())


def load_stock(
    moves: DataFrame,
    products: Listed,
    warehouse: Warehouse,
    period: Period | None = None,
    departments: Listed = (),
) -> dict[str, int]:
    """Upsert a period (default: the last seven days) for ``products``, or all if it is empty."""
    period = period or STOCK_PERIOD_RULE.default(warehouse.today)
    filtered_moves = _filter_moves(
        moves.filter(period.holds("accounting_day")), departments, products
    )
    keyed_moves = with_stock_key_columns(filtered_moves)
    if not has_hot_key(keyed_moves, DOCUMENT_KEY):
        # Repartition once so that deduplication and aggregation share a single shuffle.
        keyed_moves = keyed_moves.repartition(*DOCUMENT_KEY)
    return upsert_stock(aggregate_moves(keyed_moves), warehouse)


def get_tracked_products(source: Source, products: Listed | None) -> Listed:
    """Return ``products``, or the source's product reference table if it is None."""
    return source.read("prep_items_ref") if products is None else products


def _filter_moves(moves: DataFrame, departments: Listed, products: Listed) -> DataFrame:
    return filter_by_values(
        filter_by_values(moves, "department", departments), "product_num", products
    )


def reload_changed_keys(
    moves: DataFrame,
    warehouse: Warehouse,
    since: date,
    departments: Listed = (),
    products: Listed = (),
) -> dict[str, int]:
    """Recompute full totals for the keys that have received a move since a date or timestamp.

    Unlike a period load, this never leaves a document with a partial sum of only its later days.
    """
    keyed_moves = with_stock_key_columns(_filter_moves(moves, departments, products))
    new_moves = keyed_moves.filter(F.col("received_at") >= local_timestamp_lit(since))
    return upsert_stock(
        aggregate_moves(having_match(keyed_moves, new_moves, STOCK_KEY)), warehouse
    )


def catch_up_nights(
    moves: DataFrame,
    warehouse: Warehouse,
    run_dates: Period,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    departments: Listed = (),
    products: Listed = (),
    nights_per_write: int = 92,
) -> None:
    """Backfill the table as if a lookback load had run at the start of each day in ``run_dates``.

    Each write records its last run date, and dates up to and including that one are skipped.
    """
    last_run_date = warehouse.table(STOCK).progress(_LAST_NIGHT_KEY)
    if last_run_date:
        run_dates = Period(
            max(run_dates.first, date.fromisoformat(last_run_date) + ONE_DAY),
            run_dates.last,
        )
    moves = _filter_moves(moves, departments, products)
    for chunk in run_dates.chunks(nights_per_write):
        totals = _get_latest_nightly_totals(moves, chunk, lookback_days)
        upsert_stock(totals, warehouse, {_LAST_NIGHT_KEY: chunk.last.isoformat()})


def _get_latest_nightly_totals(
    moves: DataFrame, run_dates: Period, lookback_days: int
) -> DataFrame:
    """Return each key's totals as of ``run_day``, the last of ``run_dates`` that loads the key.

    A move is visible to a contiguous range of nightly runs. A key's last run is the latest end of
    its moves' ranges, and that run loads exactly the moves whose ranges end on that date. Each
    move therefore only needs to be aggregated for one run, rather than once per run.
    """
    accounting_period = Period.up_to(
        Period.before(run_dates.first, lookback_days).first, run_dates.last
    )
    last_run_date = F.least(
        F.date_add("accounting_day", lookback_days), F.lit(run_dates.last)
    )
    visible_moves = (
        with_stock_key_columns(moves.filter(accounting_period.holds("accounting_day")))
        .withColumn("run_day", last_run_date)
        .filter("accounting_day < run_day AND CAST(received_at AS date) < run_day")
    )
    return last_per_key(
        aggregate_moves(visible_moves, within=["run_day"]), STOCK_KEY, ["run_day"]
    )


def deduplicate_stock_table(warehouse: Warehouse) -> DataFrame:
    """Keep only the latest row per key and return those rows with a ``rows_removed`` count.

    Run this once on a table migrated from a database whose unique index treats nulls as distinct.
    Such a database appends rows with a null document again on every night of the lookback window.
    """
    table = warehouse.table(STOCK)
    stored_df = table.read()
    deduplicated_df = checkpoint_rows(deduplicate_stock(stored_df))
    table.replace(align_to_stock_table(deduplicated_df.drop("rows_removed"), stored_df))
    return deduplicated_df


def create_scratch_stock_warehouse(source: Source) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the source's stored stock table."""
    warehouse = Warehouse.scratch(source.spark)
    warehouse.table(STOCK).replace(source.read("stock_tx_stored"))
    return warehouse


def stock_transactions_load(
    spark: SparkSession, data_dir: str, period: Period = CLOSED_DAYS
) -> DataFrame:
    """Upsert a period's tracked products into a copy of the stored stock table and return it."""
    source = Source(spark, data_dir)
    warehouse = create_scratch_stock_warehouse(source)
    load_stock(
        source.read("stock_moves"), source.read("prep_items_ref"), warehouse, period
    )
    return read_stock(warehouse).select(*STOCK_COLUMNS)


def stock_touched_documents_reload(
    spark: SparkSession,
    data_dir: str,
    since: date = LAST_WEEK.first,
    departments: Listed = (),
    products: Listed = (),
) -> DataFrame:
    """Return the full totals for every stock key with recently received moves."""
    moves = Source(spark, data_dir).read("stock_moves")
    warehouse = Warehouse.scratch(spark)
    reload_changed_keys(moves, warehouse, since, departments, products)
    return read_stock(warehouse).drop("updated_at")


def stock_lookback_reload(
    spark: SparkSession,
    data_dir: str,
    run_dates: Period = _SEASON_NIGHTS,
    departments: Listed = (),
    products: Listed = (),
) -> DataFrame:
    """Backfill the nightly seven-day lookback loads and return the stock table."""
    moves = Source(spark, data_dir).read("stock_moves")
    warehouse = Warehouse.scratch(spark)
    catch_up_nights(
        moves, warehouse, run_dates, departments=departments, products=products
    )
    return read_stock(warehouse).drop("updated_at")


def stock_stored_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stock table without the duplicates appended by lookback loads."""
    return deduplicate_stock_table(
        create_scratch_stock_warehouse(Source(spark, data_dir))
    )
