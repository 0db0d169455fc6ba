"""Upsert rows into a relational database through staging tables.

Spark's JDBC writer only supports inserts, so executors load staging tables in parallel and the
database then merges them into the target in a single atomic transaction.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.merge import require_unique_keys
from tillbook.session import checkpoint_rows, is_local_session

URL_SETTING = "spark.tillbook.jdbc.url"

Dialect = Literal["merge", "on_conflict"]

_SQL_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class MergeBatch:
    """A batch of rows to upsert into a database table on the merge ``key``.

    A match updates all columns except the key and those in ``insert_only``. ``among`` is a
    predicate, such as ``document IS NULL``, that restricts which target rows can match, like a
    partial unique index.
    """

    rows: DataFrame
    key: Sequence[str]
    insert_only: Collection[str] = ()
    among: str | None = None

    @property
    def updated(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (*self.key, *self.insert_only)
        ]

    def nullable(self) -> list[str]:
        """Return the key columns that contain at least one null."""
        null_counts = self.rows.agg(
            *(F.count_if(F.isnull(name)) for name in self.key)
        ).first()
        return [name for name, count in zip(self.key, null_counts) if count]

    def statement(self, target: str, staging: str, dialect: Dialect = "merge") -> str:
        """Build the SQL that merges the ``staging`` table into ``target``.

        ``merge`` is standard SQL; ``on_conflict`` is for PostgreSQL before version 15.
        Keys are compared with null-safe equality, which only ``merge`` can express.
        """
        for name in (target, staging, *self.rows.columns):
            if not _SQL_IDENTIFIER_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain table or column name")
        columns = ", ".join(self.rows.columns)
        nullable = self.nullable()
        if dialect == "on_conflict":
            if nullable:
                raise ValueError(
                    f"rows with a null in {nullable} would be added on every run"
                )
            index = f"({', '.join(self.key)})" + (
                f" WHERE {self.among}" if self.among else ""
            )
            updates = ", ".join(f"{name} = excluded.{name}" for name in self.updated)
            return (
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging} WHERE true\n"
                f"ON CONFLICT {index} DO UPDATE SET {updates}"
            )
        equal = "t.{0} = s.{0}"
        both_null = "t.{0} IS NULL AND s.{0} IS NULL"
        conditions = [
            (f"({equal} OR {both_null})" if name in nullable else equal).format(name)
            for name in self.key
        ]
        on_clause = " AND ".join(
            conditions + ([f"t.{self.among}"] if self.among else [])
        )
        updates = ", ".join(f"{name} = s.{name}" for name in self.updated)
        values = ", ".join(f"s.{name}" for name in self.rows.columns)
        return (
            f"MERGE INTO {target} t USING {staging} s ON {on_clause}\n"
            f"WHEN MATCHED THEN UPDATE SET {updates}\n"
            f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
        )


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits how many tasks access it concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    dialect: Dialect = "merge"
    connections: int = 8

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def publish(self, target: str, *batches: MergeBatch) -> None:
        """Atomically upsert all batches into the existing table ``target``.

        This operation is idempotent.
        """
        validated = []
        for batch in batches:
            batch = replace(batch, rows=checkpoint_rows(batch.rows))
            require_unique_keys(batch.rows, batch.key)
            staging = new_table_name("staging")
            validated.append(
                (batch.rows, staging, batch.statement(target, staging, self.dialect))
            )

        with ExitStack() as temp_tables:
            statements = []
            for df, staging, merge_sql in validated:
                landing = new_table_name("landing")
                definition = (
                    f"AS SELECT {', '.join(df.columns)} FROM {target} WITH NO DATA"
                )
                for table in landing, staging:
                    temp_tables.enter_context(self.temporary(table, definition))
                df.repartition(self.connections).write.jdbc(
                    self.url,
                    landing,
                    "append",
                    {"batchsize": "5000", **self.properties},
                )
                # Deduplicate: a task lost just after its commit reinserts its rows on retry.
                statements += [
                    f"INSERT INTO {staging} SELECT DISTINCT * FROM {landing}",
                    merge_sql,
                ]
            self.execute(*statements)

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a table, optionally partitioned on the numeric, date or time column ``split_on``."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.properties
        )
        if split_on:
            bounds = f"(SELECT MIN({split_on}) AS low, MAX({split_on}) AS high FROM {table}) extent"
            lower_bound, upper_bound = reader.load(dbtable=bounds).first()
            if lower_bound is not None:
                reader.options(partitionColumn=split_on, numPartitions=self.connections)
                reader.options(lowerBound=lower_bound, upperBound=upper_bound)
        df = reader.load(dbtable=table)
        return df.select(*(F.col(name).alias(name.lower()) for name in df.columns))

    @contextmanager
    def temporary(self, table: str, definition: str) -> Iterator[None]:
        """Create a table and drop it when the context exits."""
        self.execute(f"CREATE TABLE {table} {definition}")
        try:
            yield
        finally:
            self.execute(f"DROP TABLE {table}")


def new_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


@contextmanager
def session_database(spark: SparkSession, *fallback_ddl: str) -> Iterator[Database]:
    """Yield the database configured for the Spark session.

    A local session without a JDBC URL falls back to an in-memory Derby database, initialized with
    ``fallback_ddl``. It is not visible to other processes, so a cluster must configure a URL.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    derby_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{derby_url};create=true").execute(*fallback_ddl)
    try:
        yield Database(spark, derby_url)
    finally:
        # Derby signals a successful database drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{derby_url};drop=true").execute()
