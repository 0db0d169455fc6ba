"""Schema definitions for the reports returned by franchise servers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tillbook.functions.numbers import (
    MONEY_TYPE,
    QUANTITY_TYPE,
    decimal_or_zero,
    leading_number,
    whole_count,
)
from tillbook.functions.times import iso_day, iso_time
from tillbook.plans.margin import DELIVERY_TYPES
from tillbook.plans.sales import DISCOUNT_KEY, discount_label


@dataclass(frozen=True)
class Field:
    """Maps a response field to a column. ``read`` parses the raw string, returning null on failure."""

    name: str
    column: str
    read: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Layout:
    """A report's fields, row filters and response validation rules.

    A row is dropped if a field in ``not_null`` is null, one in ``not_blank`` is null or empty, or
    one in ``not_holding`` contains the given substring. A response is rejected if a remaining row
    has an unparseable value. Optional rules also reject it if any row is missing a field
    (``all_fields``), the remaining rows have duplicates on the ``unique`` columns, or its delivery
    type is not in ``delivery_types``.
    """

    report: str
    fields: Sequence[Field]
    not_null: Sequence[str] = ()
    not_blank: Sequence[str] = ()
    not_holding: Sequence[tuple[str, str]] = ()
    all_fields: bool = False
    unique: Sequence[str] = ()
    delivery_types: Collection[str] = ()
    includes_date_to: bool = False


def _parse_money(text: Column) -> Column:
    return text.try_cast(MONEY_TYPE)


def _parse_money_or_zero(text: Column) -> Column:
    return decimal_or_zero(text, MONEY_TYPE)


def _parse_quantity_or_zero(text: Column) -> Column:
    return decimal_or_zero(text, QUANTITY_TYPE)


# The source field names below are defined by the report servers.
_DEPARTMENT = Field("Department", "department")
_DAY = Field("OpenDate.Typed", "oper_day", iso_day)
_ORDERS = Field("UniqOrderId.OrdersCount", "orders_count", whole_count)
_REVENUE = Field("DishSumInt", "revenue", _parse_money_or_zero)
_DISCOUNT = Field("DiscountSum", "discount", _parse_money_or_zero)

CRM = Layout(
    "crm",
    [
        Field("Banquet", "banquet"),
        Field("CloseTime", "close_time", iso_time),
        Field("Delivery.CloseTime", "delivery_close_time", iso_time),
        Field("Delivery.CustomerName", "delivery_customer_name"),
        Field("Delivery.Phone", "delivery_phone"),
        Field("Delivery.CustomerPhone", "delivery_customer_phone"),
        Field("Delivery.Email", "delivery_email"),
        Field("Delivery.ServiceType", "delivery_service_type"),
        _DEPARTMENT,
        Field("OrderNum", "order_num"),
        Field("TableNum", "table_num"),
        Field("OrderDiscount.Type", "order_discount_type"),
        Field("PayTypes.Combo", "pay_types_combo"),
        Field("OriginName", "origin_name"),
        Field("DishSumInt", "dish_sum_int", _parse_money),
        Field("DiscountSum", "discount_sum", _parse_money),
        Field("ProductCostBase.ProductCost", "product_cost", _parse_money),
    ],
    includes_date_to=True,
)

DISCOUNT = Layout(
    "discount",
    [
        _DEPARTMENT,
        _DAY,
        Field("OrderDiscount.Type", "discount_type", discount_label),
        _ORDERS,
        _REVENUE,
        Field("DiscountSum", "discount_sum", _parse_money_or_zero),
    ],
    not_blank=[_DEPARTMENT.name, _DAY.name],
    unique=DISCOUNT_KEY,
)

HOURLY = Layout(
    "hourly",
    [
        _DEPARTMENT,
        _DAY,
        Field("HourOpen", "hour", leading_number),
        _ORDERS,
        _REVENUE,
        _DISCOUNT,
    ],
    not_null=[_DEPARTMENT.name, _DAY.name, "HourOpen"],
)
# Exclude subtotal rows such as "10 всего", which would otherwise be parsed as hour 10.
HOURLY_WITHOUT_SUBTOTALS = replace(HOURLY, not_holding=[("HourOpen", "всего")])

MARGIN = Layout(
    "margin",
    [
        _DEPARTMENT,
        _DAY,
        _REVENUE,
        _DISCOUNT,
        Field("ProductCostBase.ProductCost", "product_cost", _parse_money_or_zero),
    ],
    not_blank=[_DEPARTMENT.name, _DAY.name],
    delivery_types=DELIVERY_TYPES,
)

STOCK = Layout(
    "stock",
    [
        _DEPARTMENT,
        Field("DateTime.DateTyped", "oper_day", iso_day),
        Field("Product.Num", "product_num"),
        Field("Product.Name", "product_name"),
        Field("Product.Type", "product_type"),
        Field("Product.MeasureUnit", "measure_unit"),
        Field("Document", "document"),
        Field("TransactionType", "transaction_type"),
        Field("Amount.StoreInOutTyped", "amount", _parse_quantity_or_zero),
    ],
)

TIMELINE = Layout(
    "timeline",
    [
        Field("Delivery.CookingFinishTime", "delivery_cooking_finish_time", iso_time),
        Field("OpenTime", "open_time", iso_time),
        Field("Delivery.PrintTime", "delivery_print_time", iso_time),
        Field("Delivery.SendTime", "delivery_send_time", iso_time),
        Field("Delivery.ActualTime", "delivery_actual_time", iso_time),
        Field("Delivery.CloseTime", "delivery_close_time", iso_time),
        Field("Delivery.ExpectedTime", "delivery_expected_time", iso_time),
        Field("OpenDate.Typed", "open_date", iso_day),
        Field("Delivery.SourceKey", "delivery_source_key"),
        Field("Delivery.DeliveryComment", "delivery_comment"),
        _DEPARTMENT,
        Field("Delivery.Region", "delivery_region"),
        Field("Delivery.Number", "delivery_number"),
        Field("Delivery.CustomerName", "delivery_customer_name"),
        Field("Delivery.Phone", "delivery_phone"),
        Field("Delivery.Address", "delivery_address"),
        Field("Delivery.Courier", "delivery_courier"),
    ],
    all_fields=True,
    includes_date_to=True,
)

LAYOUTS = (CRM, DISCOUNT, HOURLY, MARGIN, STOCK, TIMELINE)
