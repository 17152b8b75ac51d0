"""Skew-aware joins that salt hot keys, such as a hub airport that accounts for a large share of all rows."""

import math
from collections.abc import Sequence
from threading import RLock
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
)

from routeloom.core.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    with_join_hint,
    estimate_task_count,
)

_SALT_COL = "_slice"
_SKEW_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 30
# Any key outside the 1,000 most frequent has under 0.1% of the rows, so it is joined without salting.
_MAX_SALTED_KEYS = 1000


class HotKeys:
    """The keys that would overload a single task, and the number of salt buckets for each.

    Hot keys are detected from a sample. Sampling only affects partitioning: every row is still joined.
    """

    def __init__(
        self, keys: Sequence[str], hash_expr: str, bucket_counts: dict[int, int]
    ):
        self._keys = keys
        self._hash = hash_expr
        self._slices = bucket_counts
        self.join_keys = [*keys, _SALT_COL] if bucket_counts else list(keys)

    @classmethod
    def find(cls, df: DataFrame, *key_sets: Sequence[str]) -> list[Self]:
        """Detect the hot keys for each set of key columns in a single pass."""
        if not key_sets:
            return []
        # Cast so that equal keys get the same hash even if their types differ between the two sides of the join.
        cast_exprs = {
            name: f"try_cast(`{name}` AS {dtype})" for name, dtype in df.dtypes
        }
        hash_exprs = [
            f"xxhash64({', '.join(cast_exprs[key] for key in keys)})"
            for keys in key_sets
        ]
        sampled = df.selectExpr(f"array({', '.join(hash_exprs)}) AS hashes").sample(
            _SKEW_SAMPLE_FRACTION, seed=0
        )
        counts_df = (
            sampled.select(posexplode("hashes").alias("place", "key"))
            .rollup("place", "key")
            .count()
        )
        top_counts = counts_df.orderBy(desc("count")).take(
            len(key_sets) * (_MAX_SALTED_KEYS + 1) + 1
        )
        hot_keys = []
        for index, keys in enumerate(key_sets):
            key_counts = {
                key: count
                for key_set_index, key, count in top_counts
                if key_set_index == index
            }
            bucket_size = max(
                key_counts.pop(None, 0) / (2 * get_shuffle_partitions(df)),
                _MIN_SAMPLED_ROWS,
            )
            bucket_counts = {
                key: math.ceil(n / bucket_size)
                for key, n in key_counts.items()
                if n > bucket_size
            }
            hot_keys.append(cls(keys, hash_exprs[index], bucket_counts))
        return hot_keys

    def scatter(self, facts: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Assign each row to one of its key's salt buckets. The salt is deterministic across task retries.

        Hashing the ``salt_by`` columns is independent of input partitioning and allows predicate pushdown. Without
        such columns, the salt is derived from the input partition id, which can spread even exact duplicates.
        """
        if not self._slices:
            return facts
        non_key_cols = [name for name in salt_by if name not in self._keys]
        salt_source = F.hash(*non_key_cols) if non_key_cols else spark_partition_id()
        return facts.withColumn(_SALT_COL, pmod(salt_source, self._slice_count()))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row across all salt buckets of its key."""
        if not self._slices:
            return dimension
        return dimension.withColumn(
            _SALT_COL, explode(sequence(lit(0), self._slice_count() - 1))
        )

    def _slice_count(self) -> Column:
        key_literals = ", ".join(f"{key}L" for key in self._slices)
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self._slices.items()
        )
        return expr(
            f"IF({self._hash} IN ({key_literals}), map({map_entries})[{self._hash}], 1)"
        )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Equi-join a large, skewed fact table to a smaller dimension. ``how`` is inner, left, left_semi or left_anti.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled and
    hot keys are salted, using the ``spread_by`` columns if given. Detecting hot keys costs one pass over ``facts``,
    or over ``skewed_like``, an optional cheaper table with a similar key distribution. The dimension's size is
    estimated from the row count ``rows`` if given, otherwise from its file sizes.
    """
    return lookup_joins(
        facts,
        [(dimension, [on] if isinstance(on, str) else on)],
        how,
        skewed_like,
        spread_by,
        rows,
    )


def lookup_joins(
    facts: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Apply :func:`lookup_join` for each (dimension, join keys) pair, detecting all hot keys in one pass."""
    shuffle_keys = [
        tuple(keys)
        for dimension, keys in lookups
        if not fits_broadcast(dimension, rows)
    ]
    hot_keys = dict(
        zip(
            shuffle_keys,
            HotKeys.find(facts if skewed_like is None else skewed_like, *shuffle_keys),
        )
    )
    for dimension, keys in lookups:
        if hot := hot_keys.get(tuple(keys)):
            dimension = dimension if rows is None else with_join_hint(dimension, rows)
            facts = (
                hot.scatter(facts, spread_by)
                .join(hot.replicate(dimension), hot.join_keys, how)
                .drop(_SALT_COL)
            )
        else:
            facts = facts.join(broadcast(dimension), list(keys), how)
    return facts


def aggregate_in_bounded_tasks(
    df: DataFrame,
    keys: Sequence[str],
    subkeys: Sequence[str],
    *aggs: Column,
    skewed_like: DataFrame | None = None,
    growth: int = 1,
) -> DataFrame:
    """Aggregate by ``keys`` and ``subkeys`` with bounded task size, for data with nearly as many groups as rows.

    A plain ``groupBy`` builds a hash table over all rows of a scan task before shuffling. This repartitions first,
    scaling the partition count to the input size and salting hot ``keys`` by ``subkeys``. If there are no hot keys,
    grouping the result by ``keys`` needs no further shuffle. ``skewed_like`` is a materialized table used to estimate
    skew and size, where ``df`` has ``growth`` rows for each of its rows.
    """
    reference_df = df if skewed_like is None else skewed_like
    (hot,) = HotKeys.find(reference_df, keys)
    salted = hot.scatter(df, subkeys).repartition(
        estimate_task_count(reference_df, growth), *hot.join_keys
    )
    return (
        salted.groupBy(*hot.join_keys, *subkeys)
        .agg(F.count("*").alias("_rows"), *aggs)
        .drop(_SALT_COL, "_rows")
    )


class RepeatedJoin:
    """A reusable join against a materialized, skewed table, for iterative jobs.

    If the other side is too large to broadcast, the table is salted, partitioned and cached once, so each iteration
    shuffles only the other side. Lost cache blocks are recomputed from storage. Use it as a context manager.
    """

    def __init__(self, facts: DataFrame, on: str | Sequence[str]):
        self._keys = [on] if isinstance(on, str) else list(on)
        self._facts = facts
        self._hot: HotKeys | None = None
        self._laid_out: DataFrame | None = None
        self._laying_out = RLock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()

    def hot_keys(self) -> HotKeys:
        """Return the table's hot keys, detecting them on first use and caching the result."""
        with self._laying_out:
            if self._hot is None:
                (self._hot,) = HotKeys.find(self._facts, self._keys)
            return self._hot

    def join(
        self,
        other: DataFrame,
        sized_like: DataFrame | None = None,
        rows: int | None = None,
    ) -> DataFrame:
        """Inner-join ``other``. The row count ``rows`` or the materialized table ``sized_like`` bounds its size."""
        if fits_broadcast(other if sized_like is None else sized_like, rows):
            return self._facts.join(broadcast(other), self._keys)
        other = other if rows is None else with_join_hint(other, rows)
        with self._laying_out:
            if self._laid_out is None:
                hot = self.hot_keys()
                join_keys = hot.join_keys
                salted = hot.scatter(self._facts, self._facts.columns)
                partitioned = salted.repartition(
                    get_shuffle_partitions(other), *join_keys
                )
                self._laid_out = partitioned.sortWithinPartitions(*join_keys).persist()
        return self._laid_out.join(
            self._hot.replicate(other), self._hot.join_keys
        ).drop(_SALT_COL)
