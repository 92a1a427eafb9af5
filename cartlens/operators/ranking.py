"""Row numbering, ranking, top-N selection and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column, sort_key
from cartlens.functions.numbers import percent
from cartlens.sources.scratch import stage


def global_window() -> WindowSpec:
    """Return an unpartitioned window for totals, row numbers and running sums in small reports.

    It runs in a single task, so use it only after a limit or after aggregating by calendar period
    or a fixed set of labels. For keys of unbounded cardinality, use `with_distributed_row_number`
    or `with_percent`.
    """
    return Window.partitionBy()


def with_row_number(report: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based row number, `place`, to a small report in the given order."""
    return report.withColumn(
        "place", F.row_number().over(global_window().orderBy(*order_by))
    )


def top_rows(df: DataFrame, count: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top `count` rows with their row number as `place`, without a full sort."""
    return with_row_number(df.orderBy(*order_by).limit(count), *order_by)


def top_rows_per_key(
    df: DataFrame, key: str, count: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return the top `count` rows per key, with their row number as `place`.

    For a count under 1,000, Spark applies the per-key limit in each task before the shuffle, so
    no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def with_distributed_row_number(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based row number, `position`, to a materialized table of any size.

    Each task numbers one range partition, sorted by `order_by`. Only the partition sizes pass
    through a single task.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns)
    )
    cumulative_count = F.sum(F.count("*")).over(global_window().orderBy("_range"))
    offsets = indexed_df.groupBy("_range").agg(
        (cumulative_count - F.max("_serial")).alias("_offset")
    )
    position = (F.col("_serial") + F.col("_offset")).alias("position")
    return indexed_df.join(F.broadcast(offsets), "_range").select(*df.columns, position)


def with_percent(df: DataFrame, value_column: str, output_column: str) -> DataFrame:
    """Insert a percent-of-total column after `value_column` in a materialized table of any size."""
    percentage = percent(value_column, df.agg(F.sum(value_column)).scalar()).alias(
        output_column
    )
    insert_index = df.columns.index(value_column) + 1
    return df.select(*df.columns[:insert_index], percentage, *df.columns[insert_index:])


def preview(
    df: DataFrame, order_by: Sequence[str], count: int = 5, last: bool = False
) -> DataFrame:
    """Return the first or last `count` rows, with `place` counting from 1 at that end."""
    direction = F.desc_nulls_first if last else F.asc_nulls_last
    return top_rows(df, count, *map(direction, order_by))


def first_value(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the first non-null value in the given order, breaking ties by lowest value."""
    value = as_column(value)
    candidate = F.struct(sort_key(*order_by).alias("key"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def first_row(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate to a struct of `columns` from the first row in the given order, including nulls."""
    return F.min_by(F.struct(*columns), sort_key(*order_by))


def first_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order (nulls last)."""
    non_key_columns = [name for name in df.columns if name != key]
    return (
        df.groupBy(key)
        .agg(first_row(order_by, non_key_columns).alias("row"))
        .select(key, "row.*")
    )


def keep_top_groups(df: DataFrame, key: str, count: int = 10) -> DataFrame:
    """Filter to the `count` most frequent non-null keys, breaking ties by lowest key.

    The input is read twice, so it should be materialized.
    """
    key_counts = df.filter(F.isnotnull(key)).groupBy(key).count()
    top_keys = key_counts.orderBy(F.desc("count"), key).limit(count)
    return df.join(F.broadcast(top_keys), key, "left_semi")


def with_rank(
    df: DataFrame, score_column: str, output_column: str = "rank"
) -> DataFrame:
    """Rank any number of rows by descending score without sorting them; ties share a rank.

    Scores must have bounded cardinality, such as 0 to 100 in steps of 0.01, because the per-score
    counts are accumulated in a single task. The input is read twice, so it should be materialized.
    """
    cumulative_count = F.sum("count").over(
        global_window().orderBy(F.desc(score_column))
    )
    ranks = (
        df.groupBy(score_column)
        .count()
        .select(
            score_column, (cumulative_count - F.col("count") + 1).alias(output_column)
        )
    )
    return df.join(F.broadcast(ranks), score_column, "left").select(
        *df.columns, output_column
    )


def sample_rows(
    df: DataFrame, key_columns: Sequence[str], count: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of `count` rows, or all rows if there are fewer.

    Rows are selected by a seeded hash of their unique key, so the sample is deterministic
    regardless of input order or partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *key_columns), *key_columns).limit(count)
