"""CLI commands for landed responses, streams, and database exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook import targets
from tillbook.cli.commands import JOB_OPTIONS, PERIOD_OPTIONS, CommandContext, command
from tillbook.jobs import export, intake, landed, margin_history
from tillbook.quality.landed_loads import audit_hourly_load
from tillbook.sinks.database import URL_SETTING, Database
from tillbook.streaming.crm import start_order_stream, start_timeline_stream
from tillbook.streaming.deliveries import start_shift_stream, start_status_stream
from tillbook.streaming.sales import start_hourly_stream, start_margin_stream
from tillbook.streaming.stock import start_stock_stream

_STREAMS = {
    "margin": (start_margin_stream, ["order_lines"]),
    "hourly": (start_hourly_stream, ["order_lines"]),
    "stock": (start_stock_stream, ["stock_moves"]),
    "delivery-status": (start_status_stream, ["deliveries"]),
    "courier-shifts": (start_shift_stream, ["deliveries"]),
    "crm-orders": (start_order_stream, ["order_lines", "deliveries"]),
    "crm-timeline": (start_timeline_stream, ["report_responses"]),
}


@command("intake", *JOB_OPTIONS, "--files")
def _intake(ctx: CommandContext) -> None:
    """Ingest new responses into raw tables and quarantine failed or malformed ones."""
    intake.ingest_responses(ctx.responses(), ctx.warehouse)


@command(
    "landed",
    *JOB_OPTIONS,
    "--files",
    "--append-null-keys",
    "--drop-subtotals",
    report=landed.LANDED_LOADS,
)
def _landed(ctx: CommandContext) -> dict:
    """Load one report's new responses into its target table."""
    loads = landed.LANDED_LOADS | {
        "crm": landed.build_crm_load(nulls_equal=not ctx.options.append_null_keys),
        "hourly": landed.build_hourly_load(ctx.options.drop_subtotals),
    }
    return loads[ctx.options.report].run(ctx.responses(), ctx.warehouse)


@command("landed-all", *JOB_OPTIONS, "--files")
def _landed_all(ctx: CommandContext) -> DataFrame:
    """Load new responses for all six reports."""
    return landed.load_all_reports(ctx.responses(), ctx.warehouse)


@command("landed-audit", *JOB_OPTIONS, "--files")
def _landed_audit(ctx: CommandContext) -> None:
    """Record the load outcome of the rows in each hourly response."""
    audit_hourly_load(ctx.responses(), ctx.warehouse)


@command("margin-history", *JOB_OPTIONS, "--files")
def _margin_history(ctx: CommandContext) -> None:
    """Update the margin restatement history from new responses."""
    margin_history.extend_history(ctx.responses(), ctx.warehouse)


@command("stream", *JOB_OPTIONS, "--every", "--files-per-batch", stream=_STREAMS)
def _stream(ctx: CommandContext) -> None:
    """Start or resume a stream; without --every, stop after processing the available data."""
    start_stream, input_names = _STREAMS[ctx.options.stream]
    streams = (
        ctx.source.stream(name, ctx.options.files_per_batch) for name in input_names
    )
    start_stream(*streams, ctx.warehouse, ctx.options.every).awaitTermination()


@command("release", "--warehouse", table=targets.SHARED_TABLES)
def _release(ctx: CommandContext) -> None:
    """Transfer ownership of a table from its stream back to the nightly load."""
    ctx.warehouse.table(targets.SHARED_TABLES[ctx.options.table]).release()


@command("stage", *PERIOD_OPTIONS, "--dialect")
def _stage(ctx: CommandContext) -> str:
    """Stage the margin, stock and timeline loads, and print their merge statements."""
    dates = ctx.today, ctx.options.date_from, ctx.options.date_to
    batches = export.stage_loads(ctx.source, ctx.warehouse, *dates, ctx.options.dialect)
    return "\n".join(f"{batch.statement};" for batch in batches.values())


@command("margin-stage", *JOB_OPTIONS, "--dialect")
def _margin_stage(ctx: CommandContext) -> str:
    """Stage new and changed margin rows, and print their merge statement."""
    inputs = ctx.tables("order_lines", "margin_stored")
    return export.stage_margin(*inputs, ctx.warehouse, ctx.options.dialect)


@command(
    "publish", "--warehouse", "--first-day", "--dialect", table=targets.SHARED_TABLES
)
def _publish(ctx: CommandContext) -> None:
    """Merge a table into the table of the same name in the database at spark.tillbook.jdbc.url."""
    table = ctx.warehouse.table(targets.SHARED_TABLES[ctx.options.table])
    database = Database(
        ctx.spark, ctx.spark.conf.get(URL_SETTING), dialect=ctx.options.dialect
    )
    export.publish_table(table, database, ctx.options.first_day)
