"""Shared CLI options, argument parser and subcommand registration."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.periods import (
    DEFAULT_CHUNK_DAYS,
    DEFAULT_LOOKBACK_DAYS,
    Period,
    PeriodRule,
)
from tillbook.plans.margin import DELIVERY_TYPES
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.landing import read_response_files
from tillbook.sources.source import Source

PARSER = argparse.ArgumentParser(prog="tillbook")
_SUBPARSERS = PARSER.add_subparsers(required=True, metavar="command")

_OPTIONS = {
    "--source": {"required": True, "help": "the folder of input tables"},
    "--warehouse": {"required": True, "help": "the folder of target tables"},
    "--today": {
        "type": date.fromisoformat,
        "help": "the day that default periods count from",
    },
    "--date-from": {"help": "the first day; ignored without --date-to"},
    "--date-to": {
        "help": "the last day for crm, timeline and backfill; else the day after it"
    },
    "--since": {"type": date.fromisoformat, "required": True, "help": "the first day"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "leave out rows of earlier days",
    },
    "--departments": {
        "nargs": "+",
        "default": (),
        "help": "the sites to load; by default all",
    },
    "--products": {"nargs": "+", "help": "the stock products to load"},
    "--delivery-types": {
        "nargs": "+",
        "choices": DELIVERY_TYPES,
        "default": DELIVERY_TYPES,
    },
    "--lookback-days": {"type": int, "default": DEFAULT_LOOKBACK_DAYS},
    "--chunk-days": {"type": int, "default": DEFAULT_CHUNK_DAYS},
    "--learning-weeks": {"type": int, "default": 8},
    "--files": {"help": "read landed files from here instead of the input table"},
    "--create": {"action": "store_true", "help": "create the target if it is missing"},
    "--own-plan": {
        "action": "store_true",
        "help": "take the plan that 'lifecycle' wrote",
    },
    "--fresh-plan": {
        "action": "store_true",
        "help": "recompute the batch plan and use that",
    },
    "--append-null-keys": {
        "action": "store_true",
        "help": "for crm: null keys never conflict",
    },
    "--drop-subtotals": {
        "action": "store_true",
        "help": "for hourly: leave out subtotal rows",
    },
    "--dialect": {"choices": ["merge", "on_conflict"], "default": "merge"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "a new folder for the result as Parquet; else its first rows are shown"
    },
    "declaration": {
        "type": Path,
        "help": "a JSON file with filters, group_by and measures",
    },
}
JOB_OPTIONS = ("--source", "--warehouse")
PERIOD_OPTIONS = (*JOB_OPTIONS, "--today", "--date-from", "--date-to")
MODEL_OPTIONS = (*JOB_OPTIONS, "--today", "--learning-weeks")


@dataclass(frozen=True)
class CommandContext:
    """A command's parsed options, with accessors for its source, warehouse and date ranges."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def source(self) -> Source:
        return Source(self.spark, self.options.source)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def today(self) -> date:
        return self.options.today or date.today()

    def period(self, rule: PeriodRule) -> Period:
        return rule.resolve(self.today, self.options.date_from, self.options.date_to)

    def stock_period(self) -> Period:
        return self.period(PeriodRule(self.options.lookback_days))

    @property
    def learning_days(self) -> Period:
        return Period.before(self.today, 7 * self.options.learning_weeks)

    @property
    def coming_week(self) -> Period:
        return Period.up_to(self.today, self.today + timedelta(weeks=1))

    def learning_rows(self, table_name: str, date_column: str) -> DataFrame:
        return self.source.read(table_name).filter(
            self.learning_days.holds(date_column)
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.source.read(name) for name in names]

    def landed(
        self, table_name: str, read_files: Callable[..., DataFrame]
    ) -> DataFrame:
        path = self.options.files
        return read_files(self.spark, path) if path else self.source.read(table_name)

    def responses(self) -> DataFrame:
        return self.landed("report_responses", read_response_files)


CommandHandler = Callable[[CommandContext], object]


def command(
    name: str, *options: str, **choices: Collection[str]
) -> Callable[[CommandHandler], CommandHandler]:
    """Return a decorator that registers a function as a subcommand with the given options.

    ``choices`` maps additional positional arguments to their allowed values.
    """

    def register(handler: CommandHandler) -> CommandHandler:
        parser = _SUBPARSERS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(action=handler, output=None)
        for argument, values in choices.items():
            parser.add_argument(
                argument, choices=values, metavar=argument, help="%(choices)s"
            )
        for option in options:
            parser.add_argument(option, **_OPTIONS[option])
        return handler

    return register
