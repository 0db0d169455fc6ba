"""Factories for synthetic input rows with typical defaults, so tests override only the relevant fields."""

import json
from itertools import count

_ids = count(1)


def line(**overrides) -> dict:
    return {
        "line_id": next(_ids),
        "order_id": 1,
        "department": "North",
        "open_date": "2024-03-03",
        "open_time": "2024-03-03 12:00",
        "close_time": "2024-03-03 13:00",
        "order_num": "1",
        "order_type": "Delivery by courier",
        "delivery_service_type": "COURIER",
        "pay_types_combo": "Card",
        "dish_sum_int": 100,
        "discount_sum": 10,
        "product_cost": 30,
        "order_deleted": "NOT_DELETED",
        "deleted_with_writeoff": "NOT_DELETED",
        "storned": "FALSE",
        "received_at": "2024-03-03 13:01",
    } | overrides


def delivery(**overrides) -> dict:
    return {
        "order_id": 1,
        "revision": 1,
        "department": "North",
        "open_date": "2024-03-03",
        "open_time": "2024-03-03 12:00",
        "delivery_number": "1",
        "delivery_cooking_finish_time": "2024-03-03 12:20",
        "delivery_send_time": "2024-03-03 12:25",
        "delivery_actual_time": "2024-03-03 12:50",
        "delivery_expected_time": "2024-03-03 13:00",
        "delivery_region": "Near",
        "delivery_courier": "Kim",
        "received_at": "2024-03-03 13:01",
    } | overrides


def move(**overrides) -> dict:
    day = overrides.pop("day", "2024-03-03")
    return {
        "move_id": next(_ids),
        "department": "North",
        "accounting_day": day,
        "moved_at": f"{day} 09:00",
        "product_num": "042",
        "product_name": "Dough",
        "transaction_type": "INVOICE",
        "amount": 1,
        "received_at": f"{day} 09:01",
    } | overrides


def stock_row(**overrides) -> dict:
    return {
        "department": "North",
        "oper_day": "2024-03-03",
        "product_num": "042",
        "product_name": "Dough",
        "transaction_type": "INVOICE",
        "store_in_out": 1,
        "updated_at": "2024-01-01 04:00",
    } | overrides


def response(response_id: int, report: str, *elements: dict, **overrides) -> dict:
    return {
        "response_id": response_id,
        "server_name": "east",
        "report": report,
        "date_from": "2024-03-03",
        "date_to": "2024-03-04",
        "fetched_at": f"2024-03-04 {response_id % 24:02d}:00",
        "http_status": 200,
        "body": json.dumps({"data": elements}),
    } | overrides
