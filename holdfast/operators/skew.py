"""Skew-aware joins and rankings for data in which one key holds a large share of the rows.

Aggregations need no skew handling, because they partially aggregate before the shuffle. Joins and
windows send all rows of a key to one task, so hot keys are detected first and their rows are
salted or processed separately. Neither approach drops any rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from holdfast.frames import (
    estimated_bytes,
    get_shuffle_partitions,
    hint_shuffle_if_large,
)

# Session config key and default for the approximate row count at which a key is considered hot.
HOT_ROWS_SETTING = "spark.holdfast.hotKeyRows"
_DEFAULT_HOT_ROWS = 10_000

# Maximum number of hot keys, most frequent first. Any key beyond this limit holds under 0.1% of
# the rows and is processed normally.
_MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key whose row count equals the threshold.
_HOT_KEY_SAMPLE_HITS = 100
# Assumed row size. Hot key detection is skipped for inputs smaller than this times the threshold.
_BYTES_PER_ROW = 20
_SALTS_PER_TASK = 8
_SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def salt(df: DataFrame, num_buckets: int) -> Column:
    """Return an evenly distributed salt in [0, `num_buckets`) that is stable across task retries.

    Hashing the columns spreads distinct rows; hashing the input partition id spreads duplicates.
    """
    columns = ", ".join(f"`{name}`" for name in df.columns)
    return expr(f"pmod(xxhash64(spark_partition_id(), {columns}), {num_buckets})")


def hot_keys(df: DataFrame, key: str) -> tuple:
    """Return up to 1,000 values of `key` with too many rows for one task. May include None."""
    threshold = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    keys = df.select(key)
    if estimated_bytes(keys) < threshold * _BYTES_PER_ROW:
        return ()
    sample_threshold = min(_HOT_KEY_SAMPLE_HITS, threshold)
    top_keys = (
        keys.sample(sample_threshold / threshold, seed=1)
        .groupBy(key)
        .count()
        .where(f"count >= {sample_threshold}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return tuple(row[key] for row in top_keys)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into hot-key rows (`hot`, if any) and all other rows (`ordinary`)."""

    key: str
    hot_keys: tuple
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, key: str, sized_by: DataFrame | None = None
    ) -> SkewSplit:
        """Split `df`. `sized_by` is a cheaper DataFrame to sample, with a similar key distribution."""
        hot_values = hot_keys(df if sized_by is None else sized_by, key)
        if not hot_values:
            return cls(key, hot_values, df, None)
        is_hot = _is_one_of(key, hot_values)
        return cls(key, hot_values, df.where(~is_hot), df.where(is_hot))

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def each(self, ordinary_fn: Transform, hot_fn: Transform) -> SkewSplit:
        """Apply `ordinary_fn` to the ordinary rows and the equivalent `hot_fn` to the hot rows."""
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )


@dataclass(frozen=True)
class SaltedFrame:
    """A DataFrame with hot-key rows spread across salt buckets. All other rows have salt 0.

    Unlike `SkewSplit`, this scans the DataFrame, and anything joined to it, only once.
    """

    key: str
    hot_keys: tuple
    salted: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, sized_by: DataFrame | None = None
    ) -> SaltedFrame:
        """Salt `df`. `sized_by` is a cheaper DataFrame to sample, with a similar key distribution."""
        hot_values = hot_keys(df if sized_by is None else sized_by, key)
        if not hot_values:
            return cls(key, hot_values, df)
        salt_expr = when(
            _is_one_of(key, hot_values), salt(df, _salt_count(df))
        ).otherwise(0)
        return cls(key, hot_values, df.withColumn(_SALT, salt_expr))

    def rows(self) -> DataFrame:
        return self.salted.drop(_SALT)

    def join(
        self, lookup: DataFrame, how: str = "left", extra_keys: Sequence[str] = ()
    ) -> SaltedFrame:
        """Join to `lookup` (inner, left, semi or anti), replicating only its hot-key rows per salt."""
        lookup = hint_shuffle_if_large(lookup)
        if self.hot_keys:
            max_salt = when(
                _is_one_of(self.key, self.hot_keys), _salt_count(lookup) - 1
            ).otherwise(0)
            lookup = lookup.withColumn(
                _SALT, explode(sequence(lit(0), max_salt.cast("long")))
            )
        return replace(
            self, salted=self.salted.join(lookup, [*self._group, *extra_keys], how)
        )

    def flag_first(self, order: Sequence[Column | str], flag_col: str) -> SaltedFrame:
        """Add `flag_col`, which is true for exactly one row per key: the first in `order`."""

        def is_first_row(*partition_cols: Column | str) -> Column:
            return (
                row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
                == 1
            )

        flagged = self.salted.withColumn(flag_col, is_first_row(*self._group))
        if self.hot_keys:
            # Rank the first rows of the salt buckets together. Other rows stay partitioned by salt.
            is_first_overall = is_first_row(
                self.key, expr(f"IF({flag_col}, -1, {_SALT})")
            )
            flagged = flagged.withColumn(flag_col, col(flag_col) & is_first_overall)
        return replace(self, salted=flagged)

    @property
    def _group(self) -> list[str]:
        return [self.key, _SALT] if self.hot_keys else [self.key]


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, salting hot values of the first join key to avoid skew."""
    return SaltedFrame.of(df, on[0], sized_by).join(lookup, how, on[1:]).rows()


def top_per_group(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    limit: int,
    measure: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked by `order`.

    Adds `place`, the 1-based rank, and `total`, the sum of `measure` over the whole group. Rows
    are ranked within salt buckets first, so only each bucket's top rows reach the final ranking.
    """

    def select_top_rows(
        candidates: DataFrame, value_expr: str, *partition_cols: str
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(*order)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = expr(f"sum({value_expr})").over(full_window)
        rank = row_number().over(rank_window)
        return candidates.withColumns({"total": total, "place": rank}).where(
            f"place <= {limit}"
        )

    salted = df.withColumn(_SALT, salt(df, get_shuffle_partitions(df)))
    top_per_bucket = select_top_rows(salted, measure, group_col, _SALT)
    return select_top_rows(
        top_per_bucket, "IF(place = 1, total, NULL)", group_col
    ).drop(_SALT)


def _salt_count(df: DataFrame) -> int:
    return _SALTS_PER_TASK * get_shuffle_partitions(df)


def _is_one_of(key: str, values: tuple) -> Column:
    """Return a null-safe `isin` condition that is never null. `values` may include None."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (isnull(key) | in_values) if None in values else (isnotnull(key) & in_values)
