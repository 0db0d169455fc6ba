"""Tests for staging and merging into a relational database, using an in-process instance."""

import sqlite3
from datetime import date

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from tests.helpers import format_rows, write_table
from tillbook import queries
from tillbook.operators.merge import DuplicateKeyError
from tillbook.sinks.database import MergeBatch, session_database
from tillbook.targets import STOCK

THINGS = "CREATE TABLE things (id int PRIMARY KEY, n int CHECK (n < 100), note int DEFAULT 7)"


@pytest.fixture
def database(spark):
    with session_database(spark, THINGS) as db:
        db.execute("INSERT INTO things VALUES (1, 10, 1), (2, 20, 2)")
        yield db


def things(spark, values):
    df = spark.sql(f"SELECT int(id), int(n) FROM VALUES {values} AS rows (id, n)")
    return MergeBatch(df, ["id"])


def table_names(spark, database):
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') user_tables"
    return format_rows(spark.read.jdbc(database.url, query))


def test_publish_upserts_idempotently(spark, database):
    for _ in range(2):
        database.publish("things", things(spark, "(2, NULL), (3, 30)"))
    assert format_rows(database.read("things", "id")) == [
        "1 10 1",
        "2 None 2",
        "3 30 7",
    ]
    assert table_names(spark, database) == ["THINGS"]


@pytest.mark.parametrize(
    ("values", "error"),
    [("(3, 1), (3, 2)", DuplicateKeyError), ("(1, 11), (3, 100)", Py4JJavaError)],
)
def test_rejected_batch_leaves_database_unchanged(spark, database, values, error):
    with pytest.raises(error):
        database.publish("things", things(spark, "(9, 9)"), things(spark, values))
    assert format_rows(database.read("things", "id")) == ["1 10 1", "2 20 2"]
    assert table_names(spark, database) == ["THINGS"]


def test_null_key_rows_are_updated_not_duplicated(spark):
    with session_database(spark, "CREATE TABLE things (id int, n int)") as database:
        for values in ("(1, 1), (NULL, 1)", "(NULL, 2)"):
            database.publish("things", things(spark, values))
        assert format_rows(database.read("things", "id")) == ["1 1", "None 2"]
    with pytest.raises(ValueError, match="every run"):
        things(spark, "(NULL, 1)").statement("things", "staged", "on_conflict")


STORED_ON = [("D-1", "2024-01-01"), ("D-2", "2024-03-03")]
UNIQUE_INDEXES = [
    "margin_daily (department, oper_day)",
    "delivery_timeline (department, delivery_cooking_finish_time, delivery_number)",
    "crm_delivery_timeline (department, delivery_cooking_finish_time, delivery_number)",
    """stock_transactions (department, product_num, document, transaction_type)
    WHERE document IS NOT NULL""",
    """stock_transactions (department, product_num, oper_day, transaction_type)
    WHERE document IS NULL""",
]


def test_rejects_identifiers_that_require_quoting(spark):
    with pytest.raises(ValueError, match="plain"):
        things(spark, "(1, 1)").statement("things", "staged things")
