"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.sketches import approx_frequent_values
from tallystar.session import (
    maybe_repartition,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_num_partitions,
)

log = logging.getLogger(__name__)

SALT = "_salt"

# Limits on the number of salted keys and salts per key. Their product bounds the lookup rows that salting
# adds. Remaining skew is left to Spark's adaptive skew join; neither affects the results.
MAX_HOT_KEYS = 500
MAX_SALTS = 2_048


@dataclass(frozen=True)
class Salting:
    """A plan for spreading hot join keys, identified by their ``xxhash64``, across partitions.

    The plan affects task balance but never the join result. Salts are SQL strings so that view definitions can
    reuse them. If set, ``tasks`` is the partition count for repartitioning the large side, even for a small lookup.
    """

    hot_hashes: tuple[int, ...] = ()
    ways: int = 1
    tasks: int | None = None

    def row_salt_sql(self, keys: Sequence[str]) -> str:
        """Return the SQL salt expression for the large side.

        The salt derives from the input partition ID, so it spreads even identical rows and is stable across
        task retries.
        """
        if not self.hot_hashes:
            return "0"
        return f"IF({self._is_hot(keys)}, pmod(spark_partition_id(), {self.ways}), 0)"

    def lookup_salts_sql(self, keys: Sequence[str]) -> str:
        """Return the SQL expression that explodes a lookup row into one row per salt."""
        if not self.hot_hashes:
            return "0"
        return f"explode(sequence(0, IF({self._is_hot(keys)}, {self.ways - 1}, 0)))"

    def hint_sql(self, key: str, salt_col: str) -> str:
        """Return the SQL hint that repartitions the large side by ``key`` and ``salt_col``."""
        columns = f"{key}, {salt_col}" if self.hot_hashes else key
        return f"/*+ REPARTITION({self.tasks}, {columns}) */" if self.tasks else ""

    def salt_rows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the salt column to the large side."""
        return df.withColumn(SALT, F.expr(self.row_salt_sql(keys)))

    def salt_lookup(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each lookup row for every salt that its key can have on the large side."""
        return lookup.withColumn(SALT, F.expr(self.lookup_salts_sql(keys)))

    def is_salted(self, keys: Sequence[str]) -> Column:
        """Return a boolean column indicating whether the row's key is salted."""
        return F.expr(self._is_hot(keys)) if self.hot_hashes else F.lit(False)

    def _is_hot(self, keys: Sequence[str]) -> str:
        return f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in self.hot_hashes)})"


@dataclass(frozen=True, kw_only=True)
class ColumnSalting(Salting):
    """A salting plan that also hashes ``columns``, so hot-key rows from one input partition can span several tasks."""

    columns: tuple[str, ...]

    def row_salt_sql(self, keys: Sequence[str]) -> str:
        salt = super().row_salt_sql(keys)
        if not self.hot_hashes:
            return salt
        return f"IF({self._is_hot(keys)}, pmod(hash({salt}, {', '.join(self.columns)}), {self.ways}), 0)"


# For joins that cannot have hot keys.
NO_SALTING = Salting()


def plan_salting(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Salting:
    """Build a salting plan for the keys of ``df`` that would skew a join with ``lookup``.

    No salting is needed if the lookup can be broadcast. Otherwise, one scan of the keys builds a fixed-size
    frequent-items sketch, and any key that exceeds a quarter of an average partition is considered hot.
    """
    if fits_broadcast(lookup):
        return NO_SALTING
    return _find_hot_keys(df, keys, get_shuffle_partitions(df.sparkSession))


def plan_aggregation_salting(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Salting:
    """Plan salting for a join followed by an aggregation, where each task must get a bounded share of ``df``."""
    num_partitions = estimate_num_partitions(df)
    if num_partitions is None:
        return plan_salting(df, lookup, keys)
    return replace(
        _find_hot_keys(
            df, keys, max(num_partitions, get_shuffle_partitions(df.sparkSession))
        ),
        tasks=num_partitions,
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], num_partitions: int) -> Salting:
    hashes = df.selectExpr("true AS whole", f"xxhash64({', '.join(keys)}) AS key_hash")
    frequent_keys = approx_frequent_values(
        hashes, "whole", "key_hash", MAX_HOT_KEYS, 20 * MAX_HOT_KEYS
    ).collect()
    hot_hashes = sorted(
        row.key_hash
        for row in frequent_keys
        if 4 * row.estimated_rows * num_partitions > row.group_rows
    )
    log.info("Salting %d hot values of %s.", len(hot_hashes), ", ".join(keys))
    return Salting(tuple(hot_hashes), min(4 * num_partitions, MAX_SALTS))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The result has the columns of ``df``, followed by the
    remaining columns of ``lookup``. Spark broadcasts a small lookup. For a large one, both sides are shuffled
    and hot keys are salted, which triggers an eager scan of the join keys in ``df``. Pass a ``salting`` planned
    from cheaper input if ``df`` is expensive to compute or is joined repeatedly.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup join is left, inner, semi or anti, not {how!r}.")
    keys = [on] if isinstance(on, str) else list(on)
    if salting is None:
        salting = plan_salting(df, lookup, keys)
    if salting.hot_hashes:
        # Hashes depend on the data type, so the join keys must be hashed as the same type on both sides.
        lookup_keys = [
            f"try_cast({key} AS {df.schema[key].dataType.simpleString()})"
            for key in keys
        ]
        df, lookup = salting.salt_rows(df, keys), salting.salt_lookup(
            lookup, lookup_keys
        )
        keys.append(SALT)
    df = maybe_repartition(df, salting.tasks, *keys)

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        SALT, *key_aliases.values()
    )
