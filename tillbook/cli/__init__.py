"""CLI entry point: ``python -m tillbook <command> --source DIR --warehouse DIR [options]``."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from importlib import import_module

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from tillbook.cli.commands import PARSER, CommandContext
from tillbook.session import build_session

_COMMAND_MODULES = ("loads", "stock", "feeds", "analysis")


def main(argv: Sequence[str] | None = None) -> None:
    for module in _COMMAND_MODULES:
        import_module(f"{__name__}.{module}")
    options = PARSER.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    result = options.action(CommandContext(_get_or_create_session(), options))
    if options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result if isinstance(result, str) else json.dumps(result))


def _get_or_create_session() -> SparkSession:
    """Return the active session (e.g. in a notebook) with its config unchanged, or create one."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return build_session()
