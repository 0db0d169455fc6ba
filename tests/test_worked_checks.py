"""Test each data quality check on synthetic rows covering ties, nulls and boundary values."""

import pytest

from tests.rows import delivery, line, move, response
from tests.worked import case, counted, planned_batch_row, payroll_sheet


def sales(
    site: str = "North", hour: str | None = None, label: str | None = None, amount=5
) -> dict:
    fields = {"HourOpen": hour, "OrderDiscount.Type": label, "DishSumInt": amount}
    return {"Department": site, "OpenDate.Typed": "2024-03-03"} | fields


def document(name: str, day: str = "2024-03-03") -> dict:
    return {"Document": name, "DateTime.DateTyped": day}


def pull(
    response_id: int,
    report: str,
    date_from: str,
    date_to: str,
    *records: dict,
    **overrides,
) -> dict:
    period = {"date_from": f"2024-{date_from}", "date_to": f"2024-{date_to}"}
    return response(response_id, report, *records, **period, **overrides)


CASES = {
    "backfill_gap_chunks": case(
        "east margin - 1 02-01 02-07",
        "east margin - 2 02-08 02-09",
        "east margin - 3 03-03 03-03",
        report_responses=[
            pull(1, "margin", "02-01", "02-03", http_status=503),
            pull(2, "margin", "02-10", "02-12"),
            pull(3, "margin", "02-11", "03-03"),
            pull(4, "margin", "02-05", "02-04"),
            pull(5, "crm", "03-03", "03-03"),
        ],
    ),
    "crm_key_collisions": case(
        "03-03 13:00 North 1 Card 3 7 150",
        order_lines=[
            line(line_id=1, table_num="1"),
            line(line_id=2, table_num="2", dish_sum_int=None),
            line(line_id=3, table_num="1", dish_sum_int=50),
            line(line_id=4, dish_sum_int=7),
            line(line_id=5, table_num="9", storned="TRUE"),
            line(line_id=6, order_num="2"),
        ],
        deliveries=[delivery(), delivery(), delivery(revision=2)],
    ),
    "delivery_order_orphans": case(
        "2 no_delivery - 03-03",
        "4 no_lines South 03-03",
        order_lines=[
            line(line_id=1, storned="TRUE"),
            line(line_id=5, order_id=2, delivery_service_type=None),
            line(
                line_id=6, order_id=2, delivery_service_type="PICKUP", department=None
            ),
            line(line_id=7, order_id=2),
            line(line_id=8, order_id=3, delivery_service_type="courier"),
        ],
        deliveries=[delivery(), delivery(order_id=4)]
        + [delivery(order_id=4, revision=2, department="South")] * 2,
    ),
    "delivery_timeline_faults": case(
        "2 send open North 1.5",
        deliveries=[
            delivery(delivery_send_time="2024-03-03 09:00"),
            delivery(revision=2, delivery_send_time="2024-03-03 12:20"),
            delivery(
                order_id=2,
                delivery_cooking_finish_time=None,
                delivery_send_time="2024-03-03 11:59:58.500",
                delivery_actual_time="2024-03-03 11:59:59",
            ),
        ],
    ),
    "discount_duplicate_keys": case(
        "1 North 03-03 Без скидки 3 3 5",
        report_responses=[
            response(
                1,
                "discount",
                *[sales("")] * 2,
                *(
                    sales(label=label)
                    for label in (None, " ", "Без скидки", "Promo", "promo")
                ),
            ),
            response(2, "discount", sales(label="Promo")),
        ],
    ),
    "landed_load_audit": case(
        "1 True 4 1 1 2 0",
        "2 False 0 0 0 0 0",
        "3 True 2 0 0 1 1",
        "4 True 0 0 0 0 0",
        report_responses=[
            response(
                1,
                "hourly",
                *(sales(hour=hour) for hour in ("10", "10 всего", None, "11")),
            ),
            response(2, "hourly", sales(hour="12", amount="?")),
            response(3, "hourly", sales(hour="11"), sales(hour="12")),
            response(4, "hourly", body="{}"),
            response(5, "crm"),
        ],
    ),
    "landed_report_crosscheck": case(
        "'' 03-03 hourly_only 5 - 5",
        "South 03-03 differs 5 7 -2",
        "West 03-03 discount_only - 5 -5",
        report_responses=[
            response(1, "hourly", *map(sales, ["North", "North", "South", ""], "8999")),
            response(
                2, "discount", sales(amount=10), sales("South", amount=7), sales("West")
            ),
        ],
    ),
    "late_arrival_profile": case(
        "deliveries 0 1 1",
        "order_lines -1 1 0.25",
        "order_lines 0 1 0.5",
        "order_lines 1 2 1",
        order_lines=[line(), line(open_date=None)]
        + [
            line(received_at=ts)
            for ts in ("2024-03-02 23:59", "2024-03-04", "2024-03-04")
        ],
        deliveries=[delivery()] * 2,
    ),
    "payroll_row_quarantine": case(
        "1 1 superseded 2 1",
        "1 2 short_row - -",
        "1 3 bad_day - -",
        "1 4 no_department - -",
        payroll_grid=[
            *payroll_sheet(
                "1.3.24;1;;;;North;;", "x", "30.2.24;;;;;;;", "1.3.24;;;;; ;;"
            ),
            *payroll_sheet(
                "01.03.2024;1;;;; North;;", "1.3.24;1;;;;north;;", sheet_id=2
            ),
        ],
    ),
    "payroll_unreadable_amounts": case(
        "1 1 1 ' 80d' unreadable",
        "1 1 3 -NaN not_finite",
        "1 1 4 1e999 not_finite",
        "1 1 6 2,350,000 unreadable",
        payroll_grid=payroll_sheet(
            "x; 80d;1 200,5;-NaN;1e999;15%;2,350,000; ", "x;80d"
        ),
    ),
    "product_number_conflicts": case(
        "'' 1 1 0 0 0 unlisted",
        "42 4 3 1 0 2 ambiguous",
        "7 1 0 0 1 1 ok",
        stock_moves=[move()] * 2
        + [move(product_num=number) for number in (" 42 ", None, "000")],
        batch_daily_lifecycle=[planned_batch_row(1, product_num="42")],
        batch_manual_anchor=[counted(1, product_num="7")],
        prep_items_ref=[{"product_num": number} for number in ("42", "0042", "7")],
    ),
    "response_field_drift": case(
        "crm Department 1 0 2 1 1",
        "crm X.y 1 1 1 1 2",
        "stock Department 1 0 0 4 4",
        "stock Other 1 0 0 4 4",
        report_responses=[
            response(1, "crm", {"Department": "a", "X.y": ""}),
            response(2, "crm", {"X.y": None}, {}),
            response(3, "crm", {"Unseen": 1}, http_status=500),
            response(
                4,
                "stock",
                body='{"data": [{"Department": 1, "Department": 2, "Other": 3}]}',
            ),
        ],
    ),
    "response_first_rows": case(
        "1 1 - 03-03 - '' - 1.001",
        "1 2 - - - D - -",
        *(f"1 {position} - - - - - 0" for position in range(3, 11)),
        report_responses=[
            response(
                1,
                "stock",
                document("", "2024-03-03T10:00") | {"Amount.StoreInOutTyped": "1.0005"},
                document("D", "soon") | {"Amount.StoreInOutTyped": "?"},
                *[{}] * 9,
            )
        ],
    ),
    "sales_filter_funnel": case(
        "North out_of_period 2 2 200",
        "North order_deleted 1 1 100",
        "North line_deleted 1 1 100",
        "North reversed 1 1 100",
        "- other_order_type 1 1 100",
        "'' no_department 1 1 100",
        "North kept 2 1 100",
        order_lines=[
            line(open_date="2024-03-04", order_deleted="DELETED"),
            line(open_date=None, order_id=2),
            line(order_deleted=None, storned="TRUE"),
            line(deleted_with_writeoff="DELETED"),
            line(storned="false"),
            line(order_type=None, department=None),
            line(department=""),
            line(open_date="2024-01-01", dish_sum_int=None),
            line(),
        ],
    ),
    "site_spelling_variants": case(
        "'North ' North 1",
        "north North 1",
        "south South 1",
        order_lines=[
            line(department=name) for name in ("North", "North", "north", "", " ", None)
        ],
        stock_moves=[move(department=name) for name in ("North ", "south", "South")],
    ),
    "stock_cut_documents": case(
        "North 042 D INVOICE 03-01 03-03 2 7 2 5",
        "North 042 ' ' INVOICE 03-01 03-03 2 1 1 0",
        stock_moves=[
            *[move(document="D", day="2024-03-01", amount=5)] * 2,
            *(move(document="D", amount=amount) for amount in (2, None)),
            *(move(document=name, day="2024-03-01", amount=0) for name in (" ", "")),
            *(move(document=name) for name in (" ", "", "one day")),
        ],
    ),
    "stock_negative_spells": case(
        "North 042 03-01 03-03 -3",
        "North 042 04-01 04-09 -1",
        stock_moves=[
            *[move(day="2024-03-01", amount=-2)] * 2,
            move(day="2024-03-02", amount=-1),
            move(day="2024-03-04", amount=3),
            move(day="2024-04-01", amount=-1),
            move(day="2024-04-09", product_num="7"),
        ],
    ),
    "stock_vanished_documents": case(
        "east - - gone - 03-03 1 5",
        report_responses=[
            response(
                1,
                "stock",
                document("gone"),
                document("returns"),
                document("undated", "?"),
            ),
            response(2, "stock"),
            response(3, "stock", document("elsewhere"), server_name="west"),
            pull(4, "stock", "03-02", "03-03", document("earlier", "2024-03-02")),
            response(5, "stock", document("")),
            response(6, "stock", document("returns")),
        ],
    ),
    "timeline_key_collisions": case(
        "North 03-03 12:20 1 2 1",
        order_lines=[line(order_id=order_id) for order_id in (1, 2, 3)],
        deliveries=[
            delivery(),
            delivery(revision=2),
            delivery(order_id=2),
            delivery(order_id=3, delivery_number="3"),
            delivery(order_id=4, revision=9),
        ],
    ),
    "timeline_stale_rows": case(
        "North 03-03 12:20 1 1 1 2",
        "North 03-03 12:20 - 1 2 5",
        order_lines=[line(order_id=order_id) for order_id in (1, 2, 3)],
        deliveries=[
            delivery(),
            delivery(revision=2, delivery_cooking_finish_time="2024-03-03 12:30"),
            delivery(order_id=2, delivery_number=None),
            delivery(
                order_id=2,
                delivery_number=None,
                revision=5,
                delivery_courier="Самовывоз",
            ),
            *(
                delivery(order_id=3, delivery_number="3", revision=revision)
                for revision in (1, 2)
            ),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES)
def test_check_returns_expected_rows(spark, tmp_path_factory, overlapped, query):
    actual_rows = overlapped(
        lambda query: CASES[query].result(spark, tmp_path_factory, query)
    )
    assert actual_rows == CASES[query].expected
