from datetime import date

import pytest

from tillbook.jobs.nightly import build_daily_loads
from tillbook.periods import Period, PeriodRule

TODAY = date(2024, 3, 4)
JANUARY = Period(date(2024, 1, 1), date(2024, 1, 31))


@pytest.mark.parametrize("days", [7, 0, -3])
def test_chunk_size_defaults_to_one_week(days):
    bounds = [(chunk.first.day, chunk.last.day) for chunk in JANUARY.chunks(days)]
    assert bounds == [(1, 7), (8, 14), (15, 21), (22, 28), (29, 31)]


def test_single_day_has_one_chunk_and_reversed_period_has_none():
    assert Period(TODAY, TODAY).chunks() == [Period(TODAY, TODAY)]
    assert Period(JANUARY.last, JANUARY.first).chunks() == []


def test_days_per_weekday():
    assert Period(date(2024, 1, 6), date(2024, 1, 15)).days_per_weekday() == [
        2,
        1,
        1,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("period", "days"), [(JANUARY, 31), (Period.before(TODAY, 0), 0)]
)
def test_each_day_explodes_to_one_row_per_day(spark, period, days):
    assert spark.range(1).select(period.each_day()).distinct().count() == days


def test_default_period_and_end_date_inclusivity_per_load():
    periods = {
        job: [
            str(load.days.resolve(TODAY, start, "2024-01-08"))
            for start in (None, "2024-01-01")
        ]
        for job, load in build_daily_loads(lookback_days=3).items()
        if load.days
    }
    yesterday = "2024-03-03..2024-03-03"
    closed = "2024-01-01..2024-01-08"
    half_open = "2024-01-01..2024-01-07"
    assert periods == {
        "crm_orders_load": ["2024-03-03..2024-03-04", closed],
        "discount_types_daily_load": [yesterday, half_open],
        "hourly_orders_load": [yesterday, half_open],
        "margin_daily_load": [yesterday, half_open],
        "stock_transactions_load": ["2024-03-01..2024-03-03", half_open],
        "delivery_timeline_load": [yesterday, closed],
        "delivery_timeline_backfill": [yesterday, closed],
    }


def test_period_rule_rejects_non_iso_dates():
    with pytest.raises(ValueError):
        PeriodRule().resolve(TODAY, "01.01.2024", "2024-01-08")
