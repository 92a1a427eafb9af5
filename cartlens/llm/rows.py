"""Helpers for joining narrow result tables back to the documents and for ranking rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.scratch import stage

# About 60 MB as a hash table of keys.
MOST_BROADCAST_ROWS = 500_000


def row_key(*content_cols: str) -> Column:
    """Build a join key from the ID and a content hash, since IDs may be null or duplicated.

    Keys sort by ID with nulls last, and keys with null IDs can still match in a join.
    """
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(
        is_null_id, F.col("doc_id"), F.xxhash64("text", *content_cols).alias("content")
    )


def pack_rows(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Pack each document into a `key` and a `row` struct to avoid column name collisions."""
    return docs.select(row_key(*content_cols).alias("key"), F.struct("*").alias("row"))


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table of fixed-width rows if it is within the row limit.

    Broadcasting avoids shuffling the texts. Larger tables use a shuffle join, with the same result.
    """
    return (
        F.broadcast(staged_df)
        if staged_df.count() <= MOST_BROADCAST_ROWS
        else staged_df
    )


def drop_rows_by_key(docs: DataFrame, staged_keys: DataFrame) -> DataFrame:
    """Drop the documents whose `row_key` is in the `key` column of a staged table."""
    keys_to_drop = broadcast_if_small(staged_keys.select("key"))
    return pack_rows(docs).join(keys_to_drop, "key", "left_anti").select("row.*")


def join_one_row_per_key(
    docs: DataFrame, staged_keys: DataFrame, *content_cols: str
) -> DataFrame:
    """Join each row of a staged key table to one arbitrary matching document, packed as `row`."""
    return (
        pack_rows(docs, *content_cols)
        .join(broadcast_if_small(staged_keys), "key")
        .dropDuplicates(["key"])
    )


def with_rank(
    staged_df: DataFrame, group_key: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `rank`, the zero-based row number within each group when sorted by `order_by`.

    A window function would shuffle an entire group into one task. Instead, rows are
    range-partitioned, sorted and numbered within each partition, and the window sees only one row
    per group and partition. Tied rows get distinct ranks and may span partitions.
    """
    row_id = F.monotonically_increasing_id()
    null_safe_key = F.struct(group_key.alias("value"))
    keyed_df = staged_df.withColumns({"_group": null_safe_key, "_tie": row_id})
    sort_keys = ["_group", *order_by, "_tie"]
    numbered_df = stage(
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns({"_range": F.spark_partition_id(), "_serial": row_id})
    )
    window = Window.partitionBy("_group").orderBy("_range")
    offsets_df = stage(
        numbered_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("rows"), F.max("_serial").alias("last"))
        .select(
            "_group",
            "_range",
            (F.sum("rows").over(window) - 1 - F.col("last")).alias("_add"),
        )
    )
    ranked_df = numbered_df.join(offsets_df, ["_group", "_range"])
    return ranked_df.select(
        *staged_df.columns, (F.col("_serial") + F.col("_add")).alias("rank")
    )
