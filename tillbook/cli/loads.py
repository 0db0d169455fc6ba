"""CLI commands for daily loads, catch-up runs and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook import targets
from tillbook.cli.commands import JOB_OPTIONS, PERIOD_OPTIONS, CommandContext, command
from tillbook.jobs import crm, discounts, hourly, margin, nightly, payroll, timeline
from tillbook.jobs.batch_lifecycle import LIFECYCLE
from tillbook.jobs.catch_up import catch_up
from tillbook.quality.payroll import quarantine_rows
from tillbook.sources.landing import read_sheet_files

_STORED_TABLES = {
    "margin_stored": targets.MARGIN,
    "stock_tx_stored": targets.STOCK,
    "batch_daily_lifecycle": LIFECYCLE,
}


@command("night", *PERIOD_OPTIONS, "--lookback-days", "--departments", "--products")
def _night(ctx: CommandContext) -> DataFrame:
    """Run all eight daily loads."""
    dates = ctx.today, ctx.options.date_from, ctx.options.date_to
    scope = ctx.options.lookback_days, ctx.options.departments, ctx.options.products
    return nightly.run_nightly_loads(ctx.source, ctx.warehouse, *dates, *scope)


@command(
    "catch-up", *JOB_OPTIONS, "--today", "--first-day", "--departments", "--products"
)
def _catch_up(ctx: CommandContext) -> DataFrame:
    """After an outage, run all eight loads for the days after the margin table's latest date."""
    filters = ctx.options.departments, ctx.options.products
    return catch_up(
        ctx.source, ctx.warehouse, ctx.today, *filters, ctx.options.first_day
    )


@command("adopt", *JOB_OPTIONS)
def _adopt(ctx: CommandContext) -> list[str]:
    """Initialize missing warehouse tables from previously loaded tables in the source."""
    initialized_tables = []
    for name, spec in _STORED_TABLES.items():
        source_df = ctx.source.read_if_present(name)
        table = ctx.warehouse.table(spec)
        if source_df is not None and not table.exists():
            table.replace(source_df)
            initialized_tables.append(spec.name)
    return initialized_tables


@command("payroll", *JOB_OPTIONS, "--files")
def _payroll(ctx: CommandContext) -> dict:
    """Load the payroll sheets and quarantine rejected rows."""
    grid = ctx.landed("payroll_grid", read_sheet_files)
    quarantine_rows(grid, ctx.warehouse)
    return payroll.load_payroll(grid, ctx.warehouse)


@command("crm", *PERIOD_OPTIONS, "--departments")
def _crm(ctx: CommandContext) -> dict:
    """Load orders with contact details; defaults to yesterday and today."""
    inputs = ctx.tables("order_lines", "deliveries")
    period = ctx.period(crm.CRM_PERIOD_RULE)
    return crm.load_crm(*inputs, ctx.warehouse, period, ctx.options.departments)


@command("discounts", *PERIOD_OPTIONS)
def _discounts(ctx: CommandContext) -> dict:
    """Load daily sales per discount type; defaults to yesterday."""
    period = ctx.period(discounts.DISCOUNT_PERIOD_RULE)
    return discounts.load_discounts(*ctx.tables("order_lines"), ctx.warehouse, period)


@command("hourly", *PERIOD_OPTIONS, "--departments")
def _hourly(ctx: CommandContext) -> dict:
    """Load hourly sales; defaults to yesterday."""
    inputs = ctx.tables("order_lines")
    period = ctx.period(hourly.HOURLY_PERIOD_RULE)
    return hourly.load_hourly(*inputs, ctx.warehouse, period, ctx.options.departments)


@command("margin", *PERIOD_OPTIONS, "--departments", "--delivery-types")
def _margin(ctx: CommandContext) -> dict:
    """Load daily margin metrics; defaults to yesterday."""
    scope = (
        ctx.period(margin.MARGIN_PERIOD_RULE),
        ctx.options.departments,
        ctx.options.delivery_types,
    )
    return margin.load_margin(*ctx.tables("order_lines"), ctx.warehouse, *scope)


@command("margin-late-days", *JOB_OPTIONS, "--first-day")
def _margin_late_days(ctx: CommandContext) -> DataFrame:
    """Recompute margin for site-days with order lines that arrived after the nightly load."""
    inputs = ctx.tables("order_lines")
    return margin.refresh_late_days(*inputs, ctx.warehouse, ctx.options.first_day)


@command("timeline", *PERIOD_OPTIONS, "--departments")
def _timeline(ctx: CommandContext) -> dict:
    """Load the delivery timeline; defaults to yesterday."""
    inputs = ctx.tables("deliveries", "order_lines")
    period = ctx.period(timeline.TIMELINE_PERIOD_RULE)
    return timeline.load_timeline(
        *inputs, ctx.warehouse, period, ctx.options.departments
    )


@command("backfill", *PERIOD_OPTIONS, "--departments", "--chunk-days")
def _backfill(ctx: CommandContext) -> dict:
    """Backfill the CRM timeline in chunks; rerun the command to resume."""
    inputs = ctx.tables("deliveries", "order_lines")
    scope = (
        ctx.period(timeline.TIMELINE_PERIOD_RULE),
        ctx.options.departments,
        ctx.options.chunk_days,
    )
    return timeline.backfill_timeline(*inputs, ctx.warehouse, *scope)
