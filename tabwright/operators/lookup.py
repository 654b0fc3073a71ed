"""Many-to-one lookup joins for DataFrames whose join keys may be heavily skewed or mostly null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tabwright.functions.sql import quote, quote_all
from tabwright.operators.reshape import with_columns
from tabwright.session import (
    get_broadcast_threshold,
    get_max_group_rows,
    get_shuffle_partitions,
)
from tabwright.sources.workspace import checkpoint_with_metrics

_ROW_OVERHEAD_BYTES = 32
_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4


def row_size_sql(table: DataFrame) -> str:
    """Return SQL that estimates the size in bytes of a row of ``table`` in a hash table."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quote(field.name)})), 0)"
            )
    return " + ".join(size_exprs)


class Lookup:
    """A lookup table with unique ``keys``, left-joined to other DataFrames using a strategy chosen by its size.

    On first use the table is computed once, checkpointed and measured. ``stored`` marks a plain file scan,
    which needs no checkpoint. A small table is broadcast to avoid a shuffle. A large table uses a salted
    shuffle join that distributes skewed keys and null keys across many tasks.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        n_bytes: int | None = None,
        stored: bool = False,
    ):
        self.table = table
        self.keys = list(keys)
        self._n_bytes = n_bytes
        self._stored = stored

    def measure(self) -> int:
        """Return the table's estimated size in bytes. If not yet known, also checkpoint the table unless ``stored``."""
        if self._n_bytes is None:
            size_expr = f"coalesce(sum({row_size_sql(self.table)}), 0)"
            if self._stored:
                self._n_bytes = self.table.selectExpr(size_expr).first()[0]
            else:
                self.table, (self._n_bytes,) = checkpoint_with_metrics(
                    self.table, size_expr
                )
        return self._n_bytes

    def part(self, condition: str, keys: Sequence[str], *exprs: str) -> Lookup:
        """Return a filtered lookup of ``keys`` and SQL ``exprs``, using the full table's size as an upper bound."""
        n_bytes = self.measure()
        return Lookup(
            self.table.filter(condition).selectExpr(*quote_all(keys), *exprs),
            keys,
            n_bytes,
        )

    @property
    def is_small(self) -> bool:
        return self.measure() <= get_broadcast_threshold(self.table.sparkSession)

    def narrowed_to(self, df: DataFrame, on: Sequence[str] | None = None) -> Lookup:
        """Filter a large lookup table to the keys present in a small ``df``, such as a streaming micro-batch.

        A broadcast semi-join avoids shuffling the table. If the keys are too large to broadcast, return it unchanged.
        """
        if self.is_small:
            return self
        keys_df = df.selectExpr(*(on or quote_all(self.keys))).toDF(*self.keys)
        distinct_keys = Lookup(keys_df.distinct(), self.keys)
        if not distinct_keys.is_small:
            return self
        return Lookup(
            self.table.join(F.broadcast(distinct_keys.table), self.keys, "left_semi"),
            self.keys,
        )

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        like: DataFrame | None = None,
        row_id: str | None = None,
    ) -> DataFrame:
        """Left-join the table's non-key columns to ``df``. Rows with a null or unmatched key get nulls.

        ``on`` gives the join keys of ``df`` as SQL and defaults to the lookup's key names. For a large table, the
        keys are first sampled to detect skew; pass ``like`` to sample a cheaper DataFrame with the same keys.
        Skewed keys are salted by the ``row_id`` column if given, otherwise by the source partition id.
        """
        on = quote_all(self.keys) if on is None else list(on)
        is_small = self.is_small
        key_aliases = [f"_key{i}" for i in range(len(self.keys))]
        table = self.table.withColumnsRenamed(dict(zip(self.keys, key_aliases)))
        if is_small:
            return df.join(
                F.broadcast(table),
                F.expr(_equi_join_condition(on, key_aliases)),
                "left",
            ).drop(*key_aliases)
        skewed_keys_df = _find_skewed_keys(df if like is None else like, on)
        salted_df = with_columns(
            df,
            {"_salt": f"hash({quote(row_id)})" if row_id else "spark_partition_id()"},
        )
        return _salted_join(salted_df, on, table, key_aliases, skewed_keys_df).drop(
            *key_aliases
        )


def _equi_join_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> str:
    return " AND ".join(
        f"{left} = {right}" for left, right in zip(left_keys, right_keys, strict=True)
    )


def _salted_join(
    df: DataFrame,
    on: Sequence[str],
    table: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Left-join on key and salt, replicating each skewed key's lookup row once per salt value.

    ``_salt`` does not depend on row order, so a retried task sends each row to the same partition.
    """

    def with_salt_count(side_df: DataFrame, side_keys: Sequence[str]) -> DataFrame:
        if skewed_keys_df is None:
            return with_columns(side_df, {"_salts": "1"})
        key_cols = skewed_keys_df.columns[:-1]
        return side_df.join(
            F.broadcast(skewed_keys_df),
            F.expr(_equi_join_condition(side_keys, key_cols)),
            "left",
        ).drop(*key_cols)

    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salt_expr = f"IF({has_null_key}, _salt, pmod(_salt, coalesce(_salts, 1)))"
    left_df = with_columns(with_salt_count(df, on), {"_salt": salt_expr}).drop("_salts")
    replicate_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    right_df = with_columns(
        with_salt_count(table, keys), {"_copy": replicate_expr}
    ).drop("_salts")
    join_condition = F.expr(_equi_join_condition([*on, "_salt"], [*keys, "_copy"]))
    return left_df.join(right_df.hint("merge"), join_condition, "left").drop(
        "_salt", "_copy"
    )


def _find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Sample ``df`` and return its most skewed keys with their salt counts, or None if no key is skewed.

    Only the top few keys per task need salting, as any other key holds a fraction of an average task's rows.
    """
    if df.isStreaming:
        raise ValueError(
            "a lookup too large to broadcast must be attached to a stream inside foreachBatch"
        )
    spark = df.sparkSession
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
    key_cols = [f"_frequent{i}" for i in range(len(on))]
    skew_threshold = get_max_group_rows(spark) * _SAMPLE_FRACTION
    counts_df = (
        df.selectExpr(*on)
        .toDF(*key_cols)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*key_cols)
        .count()
    )
    top_keys_df = (
        counts_df.filter(f"count > {skew_threshold}")
        .orderBy(F.desc("count"))
        .limit(max_salts)
    )
    salt_count_expr = f"INT(least(ceil({_SALTS_PER_TASK} * count / {skew_threshold}), {max_salts})) AS _salts"
    skewed_keys = top_keys_df.selectExpr(*key_cols, salt_count_expr).toArrow()
    return spark.createDataFrame(skewed_keys) if skewed_keys.num_rows else None
