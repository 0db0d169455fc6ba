"""Generate small edge-case input tables that satisfy only the guaranteed table constraints.

Values are sampled from small sets to force key collisions, timestamp ties and adjacent intervals.
All data is synthetic, including the phone numbers, addresses and malformed responses.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.helpers import get_column_types, write_table
from tillbook.plans.layouts import LAYOUTS

SITES = ["North", "North", "North", "South", "South", "north", "North ", "Юг", ""]
PRODUCTS = [
    "0815",
    "0815",
    "0815",
    "815",
    " 815 ",
    "42",
    "42",
    "000",
    "",
    "б/н",
    "7",
    "8",
    "9",
]
BOUNDARY_DATES = [
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-07",
    "2024-01-08",
]
BOUNDARY_DATES += [
    "2024-01-31",
    "2024-02-01",
    "2024-02-19",
    "2024-02-20",
    "2024-02-25",
    "2024-02-26",
]
BOUNDARY_DATES += ["2024-02-27", "2024-03-03", "2024-03-04", "2024-03-05"]
MONDAYS = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(10)]
DAYS = [*map(date.fromisoformat, BOUNDARY_DATES), *MONDAYS]
LABELS = ["Promo", " Promo", "Promo\N{NO-BREAK SPACE}", "promo", "", "  ", "Без скидки"]
PHONES = [f"+7000000{number:04d}" for number in range(40)]
PHONES += ["8 (000) 000-00-01", "8 (000) 000-00-02", "12-34", "", "٠١٢٣٤٥٦٧٨٩"]
EMAILS = [
    "a@mail.example",
    " A@MAIL.example ",
    "Я@mail.example",
    "я@mail.example",
    "none",
    "",
]
EMAILS += [f"guest{number}@mail.example" for number in range(30)]
AMOUNT_CELLS = [
    "1200",
    "1 200,50",
    "3\N{NO-BREAK SPACE}400,005",
    "1_000",
    "1__0",
    ".5",
    "5.",
    "+5",
]
AMOUNT_CELLS += [
    "-7,25",
    "1e3",
    "1e999",
    "1e17",
    "NaN",
    "-nan",
    "-Infinity",
    "80d",
    "15%",
    "",
]
AMOUNT_CELLS += ["\t7\n", "2,350,000", "0x1p3", "1\N{NARROW NO-BREAK SPACE}234", "."]
INVALID_DATE_CELLS = [
    "31.02.2024",
    "005.3.2024",
    "5.3.4",
    "2024-03-05",
    "1.1.0000",
    "Дата",
    "",
]
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    "<html>",
    '{"data": {}}',
    '{"data": "x"}',
    '{"data": []} x',
]
MALFORMED_BODIES += [
    '{"data": []}{"data": []}',
    "{'data': []}",
    '[{"data": []}]',
    '{"data": [{"a"',
]
EMPTY_BODIES = [
    "{}",
    '{"data": null}',
    '{"data": []}',
    '{"Data": [{"Department": "North"}]}',
]

# Per-column candidate values that override the default generator for the column's type.
COLUMN_CHOICES = {
    "department": SITES,
    "product_num": PRODUCTS,
    "document": ["D-1", "D-1", "D-2", "D-3", "", "", " "],
    "transaction_type": ["IN", "IN", "OUT"],
    "banquet": ["FALSE"] * 5 + ["TRUE"],
    "order_type": ["Delivery by courier"] * 3 + ["Доставка самовывоз", "Hall"],
    "delivery_service_type": ["COURIER", "COURIER", "PICKUP", "courier", None],
    "origin_name": ["App", "App", "Тест", ""],
    "order_discount_type": LABELS,
    "order_deleted": ["NOT_DELETED"] * 12 + ["DELETED"],
    "deleted_with_writeoff": ["NOT_DELETED"] * 12 + ["not_deleted"],
    "storned": ["FALSE"] * 12 + ["TRUE", "FALSE "],
    "delivery_courier": ["Kim"] * 5 + ["Lee", "Lee", "Самовывоз", "самовывоз", ""],
    "delivery_phone": PHONES,
    "delivery_customer_phone": [None] * 500 + PHONES,
    "delivery_email": [None] * 200 + EMAILS,
    "server_name": ["east", "east", "west"],
    "http_status": [200] * 12 + [503],
}
NON_NULL_COLUMNS = {
    "received_at",
    "updated_at",
    "fetched_at",
    "server_name",
    "store_in_out",
}


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    for table, rows in generate_edge_case_tables(seed).items():
        write_table(data_dir, table, rows[::2])
        write_table(data_dir, table, rows[1::2])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_rows(table: str, count: int) -> list[dict]:
        return [_random_row(rng, table) for _ in range(count)]

    def with_duplicates(originals: list[dict]) -> list[dict]:
        all_rows = originals + rng.choices(originals, k=len(originals) // 5)
        return rng.sample(all_rows, len(all_rows))

    revisions = [
        _random_delivery(rng) | {"order_id": order_id, "revision": revision}
        for order_id in [*range(20, 400), -5, 2**40]
        for revision in rng.sample(range(5), rng.randint(1, 3))
    ]
    totals = {"revenue": 100, "discount": 0, "product_cost": "12.50"}
    return {
        "order_lines": [
            row | {"line_id": line_id, "order_id": rng.choice([21, rng.randrange(420)])}
            for line_id, row in zip(
                rng.sample(range(9999), 1500), generate_rows("order_lines", 1500)
            )
        ],
        "deliveries": with_duplicates(revisions),
        "stock_moves": with_duplicates(
            [_random_stock_move(rng) | {"move_id": move_id} for move_id in range(700)]
        ),
        "payroll_grid": [
            {"sheet_id": sheet_id, "row_no": row_no, "cells": _random_cells(rng)}
            for sheet_id in (1, 2, 10)
            for row_no in range(90)
        ],
        "report_responses": [
            _random_response(rng) | {"response_id": n} for n in range(1, 500)
        ],
        "margin_stored": [
            _random_row(rng, "margin_stored")
            | totals
            | {"department": site, "oper_day": day}
            for site in ("North", "West", "")
            for day in sorted(set(DAYS))[:12]
        ],
        "stock_tx_stored": with_duplicates(generate_rows("stock_tx_stored", 400)),
        "batch_daily_lifecycle": with_duplicates(
            [
                _random_batch(rng, row, "snapshot_day")
                for row in generate_rows("batch_daily_lifecycle", 900)
            ]
        ),
        "batch_manual_anchor": with_duplicates(
            [
                _random_batch(rng, row, "anchor_day")
                for row in generate_rows("batch_manual_anchor", 300)
            ]
        ),
        "prep_items_ref": [
            {
                "product_num": product_num,
                "product_name": rng.choice(["Listed", "Dough", None]),
            }
            for product_num in ("0815", "0815", "815", "42", "", "00", None)
        ],
    }


def _random_row(rng: Random, table: str) -> dict:
    return {
        column: _value(rng, column, dtype)
        for column, dtype in get_column_types(table).items()
    }


def _value(rng: Random, column: str, dtype: str):
    if column not in NON_NULL_COLUMNS and rng.random() < 0.06:
        return None
    if column in COLUMN_CHOICES:
        return rng.choice(COLUMN_CHOICES[column])
    if dtype == "date":
        return rng.choice(DAYS)
    if dtype == "timestamp_ntz":
        return _midnight(rng.choice(DAYS)) + timedelta(
            hours=rng.choice([0, 4, 4, 23.5])
        )
    if dtype.startswith("decimal"):
        return rng.choice(["0", "100", "100", "12.50", "0.01", "-30", "-12.50", "-100"])
    return rng.choice(["a", "a", "b", ""]) if dtype == "string" else None


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _random_delivery(rng: Random) -> dict:
    row = _random_row(rng, "deliveries")
    event_time = _midnight(rng.choice(DAYS)) + timedelta(
        hours=rng.choice([0, 2, 5.5, 22, 23])
    )
    offsets = [timedelta(minutes=minutes) for minutes in (-60, 0, 30, 30, 30, 60)]
    offsets += [timedelta(microseconds=1500)]
    for column in (column for column in row if column.endswith("_time")):
        row[column] = row[column] and event_time
        event_time += timedelta(days=3) if rng.random() < 0.01 else rng.choice(offsets)
    return row


def _random_stock_move(rng: Random) -> dict:
    row = _random_row(rng, "stock_moves")
    day_start = _midnight(row["accounting_day"] or DAYS[0])
    row["moved_at"] = row["moved_at"] and day_start + timedelta(
        hours=rng.choice([9, 9, 25])
    )
    row["received_at"] = day_start + timedelta(
        days=rng.choice([-1, 0.5, 0.5, 1, 6.9, 7, 12])
    )
    return row


def _random_batch(rng: Random, row: dict, date_column: str) -> dict:
    if row[date_column] and row["production_day"]:
        row["production_day"] = row[date_column] - timedelta(
            days=rng.choice([-1, 0, 1, 1, 2])
        )
    return row


def _random_cells(rng: Random) -> list[str | None]:
    day = rng.choice([*DAYS, date(1969, 3, 5), date(2068, 3, 5)])
    date_strings = [
        f"{day:%d.%m.%Y}",
        f"{day:%d.%m.%y}",
        f"\t{day.day}.{day.month}.{day.year} ",
    ]
    cells = rng.choices(AMOUNT_CELLS, k=10)
    cells[0] = rng.choice(date_strings * 12 + INVALID_DATE_CELLS)
    cells[5] = rng.choice(SITES)
    width = rng.choice([8] * 12 + [0, 7, 10])
    return [None if rng.random() < 0.03 else cell for cell in cells[:width]]


def _random_response(rng: Random) -> dict:
    layout = rng.choice(LAYOUTS)
    data = [
        _random_element(rng, layout.fields) for _ in range(rng.choice([1, 2, 3, 6, 13]))
    ]
    body = json.dumps(
        {"summary": [], "data": data},
        indent=rng.choice([None, 1]),
        ensure_ascii=rng.random() < 0.5,
    )
    edge_case_body = rng.choice([*MALFORMED_BODIES, *EMPTY_BODIES, body[:-1], None])
    start_date = rng.choice(DAYS)
    delivery_types = ["ALL", "ALL", "ALL", "COURIER", "PICKUP", "HALL", None]
    return _random_row(rng, "report_responses") | {
        "report": layout.report,
        "delivery_type": (
            rng.choice(delivery_types) if layout.report == "margin" else None
        ),
        "date_from": start_date,
        "date_to": start_date
        + timedelta(days=rng.choice([-1, 0, 1, 1, 7] * 9 + [9999])),
        "body": edge_case_body if rng.random() < 0.15 else body,
    }


def _random_element(rng: Random, fields) -> object:
    if rng.random() < 0.005:
        return rng.choice([None, 7, "text", [], {}])
    field_names = [field.name for field in fields] + ["Department.Code"] * (
        rng.random() < 0.1
    )
    return {
        name: _random_field_value(rng, name)
        for name in field_names
        if rng.random() > 0.004
    }


def _random_field_value(rng: Random, field_name: str):
    if rng.random() < 0.05:
        return None
    if rng.random() < 0.006:
        return rng.choice(["н/д", ""])
    if "Typed" in field_name and "Amount" not in field_name:
        return rng.choice(BOUNDARY_DATES[:5]) + rng.choice(["", "T00:00:00"])
    if "Time" in field_name:
        return rng.choice(BOUNDARY_DATES[:5]) + rng.choice(
            ["T10:00:00", "T23:59:59.125"]
        )
    if any(word in field_name for word in ("Sum", "Cost", "Count", "Amount")):
        return rng.choice([5, 5, 5, 5, 0, 2.9, -2.9, 1.005, "1.0005", "-0.125", 1e7])
    if field_name == "HourOpen":
        return rng.choice(
            ["10", "10 всего", "\N{NO-BREAK SPACE}07", "23:15", "ч9", "-3", 10]
        )
    field_choices = {
        "Department": SITES,
        "OrderDiscount.Type": LABELS,
        "Document": COLUMN_CHOICES["document"],
    }
    return rng.choice(field_choices.get(field_name, ["a", "a", "a", "б"]))
