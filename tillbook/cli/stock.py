"""CLI commands for loading and maintaining the stock tables."""

from __future__ import annotations

from tillbook.cli.commands import JOB_OPTIONS, PERIOD_OPTIONS, CommandContext, command
from tillbook.jobs import (
    balances,
    batch_lifecycle,
    count_differences,
    stock,
    stock_chain,
)
from tillbook.periods import Period


@command(
    "stock",
    *PERIOD_OPTIONS,
    "--departments",
    "--products",
    "--lookback-days",
    "--fresh-plan",
)
def _stock(ctx: CommandContext) -> None:
    """Merge stock movements, refresh the snapshots and rebuild the count differences."""
    scope = ctx.stock_period(), ctx.options.departments, ctx.options.products
    fresh_plan = ctx.options.fresh_plan
    stock_chain.run_stock_pipeline(
        ctx.source, ctx.warehouse, *scope, fresh_plan=fresh_plan
    )


@command(
    "stock-catch-up",
    *JOB_OPTIONS,
    "--since",
    "--today",
    "--lookback-days",
    "--departments",
    "--products",
)
def _stock_catch_up(ctx: CommandContext) -> None:
    """Backfill missed nightly stock loads from the given date through today."""
    scope = Period(ctx.options.since, ctx.today), ctx.options.lookback_days
    filters = ctx.options.departments, ctx.options.products or ()
    stock.catch_up_nights(*ctx.tables("stock_moves"), ctx.warehouse, *scope, *filters)


@command("stock-reload", *JOB_OPTIONS, "--since", "--departments", "--products")
def _stock_reload(ctx: CommandContext) -> dict:
    """Fully recompute the stock keys with movements received since the given date."""
    scope = ctx.options.since, ctx.options.departments, ctx.options.products or ()
    return stock.reload_changed_keys(*ctx.tables("stock_moves"), ctx.warehouse, *scope)


@command("stock-repair", "--warehouse")
def _stock_repair(ctx: CommandContext) -> None:
    """Deduplicate the stock table by key."""
    stock.deduplicate_stock_table(ctx.warehouse)


@command("balances", *PERIOD_OPTIONS, "--lookback-days")
def _balances(ctx: CommandContext) -> dict:
    """Refresh the daily stock snapshots; defaults to the last seven days."""
    inputs = ctx.tables("stock_moves")
    return {
        "refreshed": balances.refresh_balances(
            *inputs, ctx.warehouse, ctx.stock_period()
        )
    }


@command("lifecycle", *PERIOD_OPTIONS, "--lookback-days")
def _lifecycle(ctx: CommandContext) -> None:
    """Recompute the batch lifecycle from the stock table; defaults to the last seven days."""
    inputs = stock.read_stock(ctx.warehouse), *ctx.tables("batch_manual_anchor")
    batch_lifecycle.refresh_lifecycle(*inputs, ctx.warehouse, ctx.stock_period())


@command("differences", *JOB_OPTIONS, "--create", "--own-plan")
def _differences(ctx: CommandContext) -> dict:
    """Rebuild the differences between planned batch stock and manual counts."""
    if ctx.options.create:
        count_differences.create_difference_table(ctx.warehouse)
    lifecycle = (
        ctx.warehouse.table(batch_lifecycle.LIFECYCLE).read()
        if ctx.options.own_plan
        else None
    )
    rebuilt = count_differences.rebuild_differences(
        ctx.source, ctx.warehouse, lifecycle=lifecycle
    )
    return {"rebuilt": rebuilt}
