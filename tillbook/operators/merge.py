"""Rules for upserting source rows, unique by key, into a target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import attach, anti_join, drop_outranked, drop_null_keys

_MAX_KEYS_IN_MESSAGE = 5


class DuplicateKeyError(ValueError):
    """Raised when a single write contains duplicate keys."""


def require_unique_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with a few examples if ``df`` contains duplicate keys."""
    duplicates_df = df.groupBy(*map(F.expr, key)).count().filter("count > 1")
    examples = [row.asDict() for row in duplicates_df.take(_MAX_KEYS_IN_MESSAGE)]
    if examples:
        raise DuplicateKeyError(
            f"keys occur more than once in one write, such as {examples}"
        )


@dataclass(frozen=True)
class ReplaceRows:
    """Upsert whole rows: each source row replaces all target rows with the same key.

    If ``nulls_equal`` is false, keys containing a null never match, as in a relational database's
    default unique index, so those rows are always inserted. If a ``version`` column is set, a
    source row is ignored when the target already has its key at the same or a higher version.
    """

    nulls_equal: bool = True
    version: str | None = None

    def insert(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def merge(
        self, target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        # Cast to the target types to stay compatible with partitions this merge doesn't rewrite.
        mismatched_types = set(target_df.dtypes) - set(source_df.dtypes)
        source_df = source_df.withColumns(
            {
                name: F.col(name).cast(sql_type)
                for name, sql_type in mismatched_types
                if name in source_df.columns
            }
        )
        if self.version in target_df.columns:
            not_null_conditions = (
                ()
                if self.nulls_equal
                else (f"({key_expr}) IS NOT NULL" for key_expr in key)
            )
            stale_condition = " AND ".join(
                [f"rival > {self.version}", *not_null_conditions]
            )
            drop_condition = f"rival = {self.version} OR {stale_condition}"
            source_df = drop_outranked(
                source_df, target_df, key, self.version, drop_condition
            )
        matchable_df = source_df if self.nulls_equal else drop_null_keys(source_df, key)
        unchanged_df = anti_join(target_df, matchable_df, key, unique=True)
        return unchanged_df.unionByName(source_df, allowMissingColumns=True)


@dataclass(frozen=True)
class UpdateColumns:
    """Upsert column by column into a target that is unique by key, like SQL's MERGE.

    Each column takes the source value, even if null, and keeps the target value if the source
    lacks the column. ``on_update`` and ``on_insert`` override this with SQL expressions over
    ``old`` (target) and ``new`` (source). A matched row is updated only if ``update_if`` is true.
    Source columns prefixed with an underscore are available to these expressions but not stored.
    """

    on_update: Mapping[str, str] = field(default_factory=dict)
    on_insert: Mapping[str, str] = field(default_factory=dict)
    update_if: str = "true"

    def insert(self, source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr("struct(*) AS new").selectExpr(
            *(
                f"CAST({self.on_insert.get(name, f'new.{name}')} AS {sql_type}) AS {name}"
                for name, sql_type in _stored_types(source_df).items()
            )
        )

    def merge(
        self, target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        source_types = _stored_types(source_df)
        new_columns = [name for name in source_types if name not in target_df.columns]
        target_df = target_df.withColumns(
            {name: F.lit(None).cast(source_types[name]) for name in new_columns}
        )

        key_aliases = [f"_part_{i}" for i in range(len(key))]
        aliased_keys = [
            f"{key_expr} AS {name}" for key_expr, name in zip(key, key_aliases)
        ]
        joined_df = attach(
            target_df.selectExpr(*aliased_keys, "struct(*) AS old"),
            source_df.selectExpr(*aliased_keys, "struct(*) AS new"),
            key_aliases,
            "full_outer",
        )
        select_exprs = []
        for name, sql_type in target_df.dtypes:
            default_expr = f"new.{name}" if name in source_types else f"old.{name}"
            select_exprs.append(f"""CAST(CASE
                    WHEN old IS NULL THEN {self.on_insert.get(name, default_expr)}
                    WHEN new IS NOT NULL AND ({self.update_if}) THEN {self.on_update.get(name, default_expr)}
                    ELSE old.{name}
                END AS {sql_type}) AS {name}""")
        return joined_df.selectExpr(*select_exprs)


MergeRule = ReplaceRows | UpdateColumns


def additive_updates(*columns: str) -> dict[str, str]:
    """Build update expressions that add the source values to the target values."""
    return {name: f"old.{name} + new.{name}" for name in columns}


def conditional_updates(condition: str, *columns: str) -> dict[str, str]:
    """Build update expressions that take the source values only where ``condition`` is true."""
    return {name: f"IF({condition}, new.{name}, old.{name})" for name in columns}


def _stored_types(df: DataFrame) -> dict[str, str]:
    return {name: sql_type for name, sql_type in df.dtypes if not name.startswith("_")}
