"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and never splits the right side of a left join. That covers lookups in materialized tables. Use
`salted_join` for joins with a large aggregated side and for left joins that fan out.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.scratch import create_session_dir, stage
from cartlens.sources.storage import write_table

ROWS_PER_TASK_SETTING = "spark.cartlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Above this many hot keys, fall back to a shuffle join, which AQE can split automatically.
_MAX_BROADCAST_KEYS = 500_000
# Expected number of sampled rows for a key at the detection threshold.
_SAMPLED_ROWS = 25

# Hot key candidates per DataFrame, cached until the DataFrame is garbage collected.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The join key values that would overload a task, and how to salt their rows.

    `slices` maps each hot key, which may be null, to its number of salt buckets. It is None if
    there are no hot keys. The salt is a deterministic hash of the `spread_by` columns, so a
    retried task assigns the same salts.
    """

    key: str
    spread_by: Sequence[str]
    slices: DataFrame | None

    def __bool__(self) -> bool:
        return self.slices is not None

    def in_own_slice(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign a single salt to each row of the skewed side."""
        salt = F.pmod(F.xxhash64(*self.spread_by), _salt_count())
        return self._with_counts(df).withColumn(salt_column, salt).drop("_slices")

    def in_every_slice(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row of the other side per salt of its key, flagged with `_was_split`."""
        num_salts = F.when(F.isnull(self.key), 1).otherwise(_salt_count())
        salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(salt_column)
        replicated_df = self._with_counts(df).select(
            "*", (num_salts > 1).alias("_was_split"), salts
        )
        return replicated_df.drop("_slices")

    def _with_counts(self, df: DataFrame) -> DataFrame:
        is_hot = F.col(self.key).eqNullSafe(F.col("_hot"))
        return df.join(self.slices.toDF("_hot", "_slices"), is_hot, "left").drop("_hot")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def as_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Materialize a small aggregate of a large table for use as the right side of a regular join.

    Spark estimates an aggregate's size from its input, so it would shuffle the entire left side
    to join a few rows. Once the aggregate is materialized, Spark broadcasts it if its actual size
    allows, and can otherwise split skewed keys automatically.
    """
    return stage(aggregated_df)


def find_hot_keys(df: DataFrame, key: str, spread_by: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys exceed the per-task row limit.

    Scans the key column of a materialized table once per DataFrame and shuffles only the sample.
    The estimate affects load balancing, never the result.
    """
    if (candidates := _find_hot_key_candidates(df, key)) is None:
        return HotKeys(key, spread_by, None)
    num_salts = F.ceil(F.col("rows") / rows_per_task(df.sparkSession))
    return HotKeys(key, spread_by, _build_salt_table(candidates, key, num_salts))


def find_join_hot_keys(
    left: DataFrame, right: DataFrame, left_hot: HotKeys, right_hot: HotKeys
) -> tuple[HotKeys, HotKeys]:
    """Compute the hot keys and salt counts for both sides of a many-to-many join.

    A key's join output can overload a task even if its row count on each side is within the
    limit. Such keys are salted into a grid of left and right buckets whose cells each fit a task.
    """
    key = left_hot.key
    candidate_dfs = [
        keys.select(key)
        for df in (left, right)
        if (keys := _find_hot_key_candidates(df, key)) is not None
    ]
    if not candidate_dfs:
        return left_hot, right_hot
    candidate_keys = _broadcast_keys_if_small(candidate_dfs[0].union(candidate_dfs[-1]))
    left_counts, right_counts = (
        df.select(key)
        .join(candidate_keys, key, "left_semi")
        .groupBy(key)
        .count()
        .toDF(key, count_column)
        for count_column, df in (("lefts", left), ("rights", right))
    )
    key_counts = stage(
        left_counts.join(right_counts, key, "full").fillna(1, ["lefts", "rights"])
    )
    left_counts = F.col("lefts").cast("double")
    right_counts = F.col("rights")
    num_tasks = F.ceil(left_counts * right_counts / rows_per_task(left.sparkSession))
    num_left_salts = F.least(
        F.ceil(F.sqrt(num_tasks * left_counts / right_counts)), num_tasks
    )
    return (
        replace(left_hot, slices=_build_salt_table(key_counts, key, num_left_salts)),
        replace(
            right_hot,
            slices=_build_salt_table(
                key_counts, key, F.ceil(num_tasks / num_left_salts)
            ),
        ),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    how: str = "inner",
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting each side's hot keys to spread them over tasks.

    Without hot keys, this is a regular join that reuses the inputs' partitioning. In a left join,
    every key of `right_hot` must have a row in `right`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    salt_columns = []
    if left_hot:
        salt_columns.append("_left_slice")
        left = left_hot.in_own_slice(left, "_left_slice")
        right = left_hot.in_every_slice(right, "_left_slice").drop("_was_split")
    if right_hot:
        salt_columns.append("_right_slice")
        left = right_hot.in_every_slice(left, "_right_slice")
        right = right_hot.in_own_slice(right, "_right_slice").withColumn(
            "_matched", F.lit(True)
        )
    if left_hot and right_hot:
        # Repartition explicitly, or AQE would coalesce the salted partitions as their input is small.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = left.repartition(num_partitions, join_key, *salt_columns)
    joined = left.join(right, [join_key, *salt_columns], how)
    if right_hot and how == "left":
        # Drop unmatched replicas: a left row in an empty salt bucket has matches in other buckets.
        joined = joined.filter(F.col("_matched").isNotNull() | ~F.col("_was_split"))
    return (
        joined.drop(*salt_columns, "_matched", "_was_split") if salt_columns else joined
    )


def _find_hot_key_candidates(df: DataFrame, key: str) -> DataFrame | None:
    """Return keys that could skew a many-to-many join, with their estimated `rows`, or None."""
    threshold = math.isqrt(rows_per_task(df.sparkSession))
    cache = _hot_key_cache.setdefault(df, {})
    if (key, threshold) not in cache:
        fraction = min(1.0, _SAMPLED_ROWS / threshold)
        estimated_rows = (F.count("*") / fraction).alias("rows")
        candidates = (
            df.select(key)
            .sample(fraction, seed=0)
            .groupBy(key)
            .agg(estimated_rows)
            .filter(f"rows > {threshold}")
        )
        materialized_df = (
            None
            if candidates.isEmpty()
            else write_table(candidates, create_session_dir(df.sparkSession))
        )
        cache[key, threshold] = materialized_df
    return cache[key, threshold]


def _build_salt_table(
    key_counts: DataFrame, key: str, num_salts: Column
) -> DataFrame | None:
    return _broadcast_keys_if_small(
        key_counts.filter(num_salts > 1).select(key, num_salts.alias("slices"))
    )


def _broadcast_keys_if_small(keys: DataFrame) -> DataFrame | None:
    """Add a broadcast hint to a materialized key table if it is small; return None if empty."""
    count = keys.count()
    if count == 0:
        return None
    return F.broadcast(keys) if count <= _MAX_BROADCAST_KEYS else keys


def _salt_count() -> Column:
    return F.coalesce(F.col("_slices").cast("long"), F.lit(1))
