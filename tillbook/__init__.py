"""Daily Spark loads, data quality checks and reports for a multi-site food and delivery business."""

from tillbook.periods import Period
from tillbook.session import build_session
from tillbook.sinks.warehouse import Warehouse
from tillbook.sources.source import Source

__all__ = ["Period", "Source", "Warehouse", "build_session"]
