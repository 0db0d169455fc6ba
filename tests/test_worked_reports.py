"""Test each report on synthetic rows covering ties, nulls and boundaries. Phone numbers are fake."""

import pytest

from tests.rows import delivery, line, move
from tests.worked import case, counted, planned_batch_row, payroll_sheet

_TIME_COLUMNS = {
    "opened": "open_time",
    "cooked": "delivery_cooking_finish_time",
    "sent": "delivery_send_time",
    "handed": "delivery_actual_time",
    "promised": "delivery_expected_time",
}


def order(order_id: int, customer: int | None = None, **overrides) -> dict:
    """Build a delivery row. ``_TIME_COLUMNS`` overrides may omit the year or date (2024-03-03)."""
    phone = None if customer is None else f"+7{customer:010}"
    row = delivery(order_id=order_id, delivery_phone=phone)
    for name, value in overrides.items():
        if name in _TIME_COLUMNS and value:
            value = f"2024-{value}" if " " in value else f"2024-03-03 {value}"
        row[_TIME_COLUMNS.get(name, name)] = value
    return row


CASES = {
    "ad_budget_revenue_fit": case(
        "North 3 15 -100 0.866",
        "South 1 - - -",
        payroll_grid=payroll_sheet(
            *(f"{day}.3.24;;;;;North;{day}0;" for day in (1, 2, 3, 4)),
            "3.3.24;;;;;South;nan;",
        ),
        order_lines=[line(open_date=f"2024-03-0{day}") for day in (1, 2, 5)]
        + [line(dish_sum_int=400), line(department="South")],
    ),
    "batch_age_profile": case(
        "North 042 03-03 6 2 2 2 0.5",
        "North 7 03-03 5 5 0 - -",
        batch_daily_lifecycle=[
            *[planned_batch_row(1, production_day="2024-03-01")] * 2,
            planned_batch_row(3, production_day="2024-03-03"),
            planned_batch_row(2, production_day="2024-03-04"),
            planned_batch_row(-1, production_day="2024-02-01"),
            planned_batch_row(5, product_num="7"),
        ],
    ),
    "courier_cost_per_delivery": case(
        "North 03-03 3 2 90 30",
        "South 03-03 1 1 - -",
        payroll_grid=payroll_sheet("3.3.24;;90;;;North;;"),
        deliveries=[
            *[order(1), order(2, delivery_courier="Lee"), order(3), order(3), order(4)],
            order(4, revision=2, delivery_courier="Самовывоз"),
            order(5, department="South"),
            order(6, handed=None),
        ],
    ),
    "courier_scorecard": case(
        "North Kim 1 1 0 1500 0.8333",
        "North Lee 2 1 1 2250 1.0714",
        deliveries=[
            order(1),
            order(2, delivery_courier="Lee", handed="13:00"),
            order(
                3,
                delivery_courier="Lee",
                handed="13:05",
                delivery_region=None,
                open_date=None,
            ),
            order(4, handed="12:25"),
        ],
    ),
    "courier_trips": case(
        "North Kim 03-03 23:30 03-04 00:20 3 2 -",
        "North Kim 03-04 00:21 03-04 00:21 1 5 60",
        deliveries=[
            order(3, sent="23:30", handed="23:50"),
            order(4, sent="23:35", handed="23:40"),
            order(2, sent="23:50", handed="03-04 00:20"),
            order(5, sent="03-04 00:21", handed="03-04 00:21"),
            order(1, sent="23:45", handed="23:44"),
        ],
    ),
    "customer_cohort_retention": case(
        "02-26 - 0 2 2 1",
        "02-26 - 1 1 2 0.5",
        deliveries=[
            order(2, customer=1, delivery_source_key="App"),
            order(1, customer=1),
            order(3, delivery_phone="8 (000) 000-00-01", open_date="2024-03-04"),
            order(4, customer=2, open_date="2024-02-26"),
            order(5, customer=2, open_date="2024-03-04", handed=None),
            order(6, customer=0),
        ],
    ),
    "customer_rfm_scores": case(
        "0000000001 1 2 180 2 4 4",
        "0000000002 1 1 90 2 1 2",
        "0000000003 30 1 -10 1 1 1",
        deliveries=[
            *[order(1, customer=1, open_date="2024-03-04")] * 2,
            order(2, customer=1),
            order(3, customer=2, open_date="2024-03-04"),
            order(4, customer=3, open_date="2024-02-04"),
            order(5, customer=3, open_date="2024-03-05"),
            order(6, customer=4),
        ],
        order_lines=[line(order_id=order_id) for order_id in (1, 2, 3, 5)]
        + [line(order_id=4, dish_sum_int=None), line(order_id=6, storned="TRUE")],
    ),
    "daily_site_profit": case(
        "North 03-03 100 10 30 10 11 39 True True",
        "South 03-03 0 0 0 2 0 -2 False True",
        "West 03-03 100 10 30 0 0 60 True False",
        payroll_grid=payroll_sheet(
            "3.3.24;1;2;3;4;North;5;6", "3.3.24;inf;2;1e17;;South;;"
        ),
        order_lines=[line(), line(department="West"), line(department="")],
    ),
    "delivery_on_time_daily": case(
        "North 03-03 Near 2 1 0.5 1.5",
        "North 03-03 - 1 0 1 -",
        deliveries=[
            order(1, handed="13:00"),
            order(2, handed="13:00:01.500"),
            order(3, delivery_region=None),
            order(4, promised=None),
            order(5, handed="14:00"),
        ],
        order_lines=[line(order_id=order_id) for order_id in (1, 1, 2, 3, 4)],
    ),
    "delivery_stage_durations": case(
        "North 02-26 cooking 2 1500 1200 1800",
        "North 02-26 waiting 1 300 300 300",
        "North 02-26 riding 1 1500 1500 1500",
        "North 02-26 total 1 3000 3000 3000",
        deliveries=[
            order(1),
            order(2, cooked="12:30", handed=None),
            order(3, open_date=None),
        ],
    ),
    "delivery_timeline_report": case(
        *(
            "03-03 12:20 03-03 12:00 - 03-03 12:25 03-03 12:50 - 03-03 13:00 03-03 - - "
            f"North Near 1 - - - {courier}"
            for courier in ("Kim", "Lee")
        ),
        deliveries=[
            *(order(1, revision=revision) for revision in (1, 2)),
            order(1, revision=3, delivery_courier="Lee"),
            order(1, revision=4, delivery_courier="Самовывоз"),
            order(1, revision=5, open_date="2024-03-05"),
            order(1, revision=6, cooked=None),
            order(2, delivery_number="no lines"),
        ],
        order_lines=[line(), line()],
    ),
    "discount_mix_weekly": case(
        "North 02-26 Promo 2 0 20 -80 - 1",
        "North 02-26 Без скидки 1 100 10 60 0.1 0.5",
        order_lines=[
            line(order_discount_type="Promo"),
            line(order_discount_type=" "),
            line(
                order_id=2,
                order_discount_type="Promo\N{NO-BREAK SPACE}",
                dish_sum_int=-100,
            ),
        ],
    ),
    "hourly_load_profile": case(
        "North 7 9 2 1 1 True",
        "North 7 12 2 1 2 False",
        order_lines=[
            *(line(order_id=order_id) for order_id in (1, 1, 2)),
            line(order_id=3, open_time="2024-03-03 09:59"),
            line(order_id=4, open_time="2024-02-25 09:00", open_date="2024-02-25"),
            line(order_id=5, order_type="Hall", open_date="2024-02-18"),
        ],
    ),
    "kitchen_peak_concurrency": case(
        "North 03-02 1 1 03-03 11:00",
        "North 03-03 4 3 03-03 12:20",
        deliveries=[
            order(1, opened="12:00", cooked="12:20"),
            order(2, opened="12:20", cooked="12:40"),
            order(3, opened="12:20", cooked="12:30", delivery_courier=None),
            order(4, opened="11:00", cooked="13:00", open_date="2024-03-02"),
            order(5, opened="12:30", cooked="12:50"),
            order(6, opened="12:20", cooked="12:20"),
        ],
    ),
    "lateness_by_hourly_load": case(
        "North 0 1 0 -",
        "North 2 2 0.5 1200",
        order_lines=[line(), line(), line(order_id=9, order_type="Hall")],
        deliveries=[
            order(1),
            order(2, handed="13:01", cooked=None),
            order(3, opened="13:00"),
        ],
    ),
    "reorder_after_late_delivery": case(
        "North False 1 1 1",
        "North True 2 0 0",
        deliveries=[
            order(1, customer=1, handed="02-01 13:00", promised="02-01 13:00"),
            order(2, customer=1, opened="02-15 13:00", department="South"),
            order(3, customer=2, handed="02-01 13:01", promised="02-01 13:00"),
            order(4, customer=2, opened="02-01 13:01"),
            order(5, customer=2, opened="02-15 13:01:01"),
            order(6, customer=3, handed="02-19 23:59", promised="02-19 23:00"),
            order(7, customer=4, handed="02-20 00:00"),
        ],
    ),
    "revenue_anomaly_days": case(
        "North 01-29 49 100 10 -5.1",
        order_lines=[
            line(
                department=site,
                open_date=f"2024-01-{7 * week + 1:02}",
                dish_sum_int=revenue,
            )
            for site, revenues in {
                "North": [100, 110, 90, 150, 49],
                "Four days": [100, 101, 99, 900],
                "No spread": [100, 100, 100, 100, 900],
            }.items()
            for week, revenue in enumerate(revenues)
        ],
    ),
    "revenue_trend_daily": case(
        "North 01-01 0 0 0 -",
        "North 01-31 50 150 150 -",
        "North 02-01 150 200 150 0.5",
        "North 02-07 0 150 150 -1",
        where="string(oper_day) RLIKE '(12-31|01-01|01-31|02-01|02-07)$'",
        order_lines=[
            line(open_date="2023-12-31"),
            line(open_date="2024-01-25"),
            line(open_date="2024-01-31", dish_sum_int=50),
            line(open_date="2024-02-01", dish_sum_int=150),
        ],
    ),
    "sales_report_by_spec": case(
        "North - Card 2 200 20 60",
        "North - Cash 1 - 10 30",
        order_lines=[line(banquet=None)]
        + [
            line(banquet="FALSE", **overrides)
            for overrides in (
                {},
                {"order_id": 2, "open_date": "2024-03-04"},
                {"pay_types_combo": "Cash", "dish_sum_int": None},
                {"open_date": "2024-01-01"},
                {"origin_name": "Тест"},
                {"pay_types_combo": ""},
                {"pay_types_combo": None},
            )
        ],
    ),
    "sales_report_subtotals": case(
        "detail 03-03 12 North 1 100 10",
        "detail 03-03 12 - 1 100 10",
        "detail 03-03 - North 1 100 10",
        "hour 03-03 12 - 1 200 20",
        "hour 03-03 - - 1 100 10",
        "day 03-03 - - 2 300 30",
        "total - - - 2 300 30",
        order_lines=[line(), line(department=None), line(order_id=2, open_time=None)],
    ),
    "service_margin_ranking": case(
        "03-01 COURIER North 90 60 0.6667 1",
        "03-01 COURIER South 90 60 0.6667 1",
        "03-01 COURIER West 0 -30 - 3",
        "03-01 OTHER North 90 60 0.6667 1",
        order_lines=[
            line(),
            line(department="South"),
            line(department="West", dish_sum_int=10),
            line(delivery_service_type="courier"),
        ],
    ),
    "stock_count_to_count_variance": case(
        "North 042 03-03 03-01 5 2 6 -1",
        "North 042 03-04 03-03 6 0 0 -6",
        batch_manual_anchor=[counted(6), counted(None, anchor_day="2024-03-04")]
        + [counted(quantity, anchor_day="2024-03-01") for quantity in (4, 4, 1)],
        stock_moves=[
            move(day="2024-03-01"),
            *[move(amount=2)] * 2,
            move(product_num="42"),
        ],
    ),
    "stock_day_key_turnover": case(
        "North 03-03 042 - - - '' INVOICE 0",
        "North 03-04 042 Dough - - - INVOICE 1",
        stock_moves=[
            move(move_id=2, document="B", amount=-1),
            *[move(move_id=1, document="", product_name=None)] * 2,
            move(move_id=3, moved_at="2024-03-04 00:00"),
        ],
    ),
    "stock_days_of_cover": case(
        "North 042 10 4 17.5 02-01",
        "North 7 -1 1 0 -",
        "North 8 1 0 - 03-03",
        stock_moves=[move(product_num="7", amount=-1), move(product_num="8")]
        + [move(day="2024-03-05")]
        + [
            move(day=f"2024-{day}", amount=amount)
            for day, amount in {
                "02-01": 20,
                "02-26": -6,
                "02-27": -2,
                "03-04": -2,
            }.items()
        ],
    ),
    "stock_movement_report": case(
        "North 03-03 042 Dough - - - INVOICE 0",
        "North 03-03 042 Dough - - '' INVOICE 1",
        "North 03-04 042 Dough - - - INVOICE 0",
        stock_moves=[
            *[move(), move(amount=-1), move(day="2024-03-04"), move(day="2023-12-31")],
            *[move(document="")] * 2,
            move(moved_at="2024-03-04 01:00", amount=None),
        ],
    ),
    "stock_shrinkage_ranking": case(
        "North 1 9 1 0 -3 3 -",
        "North 2 1 1 2 1 1 0.5",
        "North 3 10 1 2 1 1 0.5",
        "North 4 2 1 2 1 1 0.5",
        "North 5 3 1 2 1 1 0.5",
        batch_manual_anchor=[
            counted(1, product_num=number) for number in "4 3 2 10 1 1".split()
        ]
        + [counted(-3, product_num="9"), counted(1, department="Surplus")],
        batch_daily_lifecycle=[
            planned_batch_row(2, product_num=number) for number in "1 2 3 4 10".split()
        ],
    ),
    "weekly_labour_share": case(
        "North 02-26 1 90 45 0.5 1",
        "South 02-26 1 90 45 0.5 1",
        "West 02-26 1 90 9 0.1 3",
        "East 02-26 1 0 9 - -",
        payroll_grid=payroll_sheet(
            "3.3.24;45;;;;North;7;7",
            "3.3.24;10;10;10;15;South;;",
            *(f"3.3.24;9;;;;{site};;" for site in ("West", "East", "No sales")),
        ),
        order_lines=[line(department=site) for site in ("North", "South", "West")]
        + [line(department="East", dish_sum_int=10), line(open_date="2024-03-02")],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_report_returns_expected_rows(spark, tmp_path_factory, overlapped, query):
    actual_rows = overlapped(
        lambda query: CASES[query].result(spark, tmp_path_factory, query)
    )
    assert actual_rows == CASES[query].expected
