"""Data profiling for flat tables, keyed by name. Each scan covers all columns of a table."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from cartlens.functions.numbers import double, sum_or_zero
from cartlens.operators.cleaning import without_nan
from cartlens.operators.frames import (
    explode_records,
    run_concurrently,
    literal_table,
    summarize,
    union_all,
)
from cartlens.operators.prefilter import find_duplicate_candidates
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.ranking import first_value, preview, global_window

_NUMERIC_AGGREGATES = {
    "mean_value": F.avg,
    "std_value": F.stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}


class ForeignKey(NamedTuple):
    """A foreign key: a child column whose values should occur in a parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def schema_report(df: DataFrame, data_type: type[DataType] = DataType) -> DataFrame:
    """Return each column's name, position and type, optionally filtered by data type."""
    rows = [
        (field.name, position, field.dataType.simpleString())
        for position, field in enumerate(df.schema, 1)
        if isinstance(field.dataType, data_type)
    ]
    schema = "column_name string, column_position int, data_type string"
    return literal_table(df.sparkSession, rows, schema)


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts, plus `total_rows` across all tables."""
    shapes = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
    return shapes.withColumn("total_rows", F.sum("row_count").over(global_window()))


def compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `null_counts`, plus the mean, sample stddev, min and max of each numeric column.

    Scans each table once. Pass the materialized result to other profiling functions as `totals`
    to avoid repeating the scan.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        numeric_columns = columns_of_type(df, NumericType)

        def aggregate_columns(agg_func: Callable[[Column], Column]) -> Column:
            agg_exprs = {
                column: agg_func(F.col(column).cast("double"))
                for column in numeric_columns
            }
            return F.array(
                *(agg_exprs.get(column, double(None)) for column in df.columns)
            )

        null_count_array = F.array(
            *(F.count_if(F.isnull(column)) for column in df.columns)
        )
        column_names, data_types = map(list, zip(*df.dtypes))
        return without_nan(df).agg(
            F.lit(name).alias("table_name"),
            F.lit(column_names).alias("names"),
            F.lit(data_types).alias("kinds"),
            F.count("*").alias("row_count"),
            null_count_array.alias("nulls"),
            *(
                aggregate_columns(agg_func).alias(metric)
                for metric, agg_func in _NUMERIC_AGGREGATES.items()
            ),
        )

    table_stats = union_all(profile_table(name, df) for name, df in tables.items())
    return table_stats.select(
        "*", F.posexplode("nulls").alias("index", "null_count")
    ).select(
        "table_name",
        F.get("names", "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        F.get("kinds", "index").alias("data_type"),
        "row_count",
        "null_count",
        F.aggregate("nulls", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "table_null_count"
        ),
        *(F.get(metric, "index").alias(metric) for metric in _NUMERIC_AGGREGATES),
    )


def null_counts(
    tables: Mapping[str, DataFrame], totals: DataFrame | None = None
) -> DataFrame:
    """Return each column's position, type and null/NaN count, with table row and null totals."""
    return (compute_column_stats(tables) if totals is None else totals).drop(
        *_NUMERIC_AGGREGATES
    )


def marker_counts(raw_df: DataFrame, markers: Collection[str]) -> list[Column]:
    """Build aggregates that count the marker strings in each column, aliased by column name."""
    return [
        F.count_if(F.col(name).isin(list(markers))).alias(name)
        for name in raw_df.columns
    ]


def marker_report(
    counts_by_table: Mapping[str, Mapping[str, int]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each column's marker count, with its null count, min and max in the stored `tables`.

    `counts_by_table` holds the `marker_counts` of every table that was read with markers.
    """

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        numeric_exprs = {
            c: F.col(c).cast("double") for c in columns_of_type(df, NumericType)
        }
        records = [
            {
                "table_name": name,
                "column_name": column,
                "row_count": F.count("*"),
                "marker_count": F.lit(
                    counts_by_table[name][column] if name in counts_by_table else 0
                ).cast("bigint"),
                "null_count": F.count_if(F.isnull(column)),
                "value_min": F.min(numeric_exprs.get(column, double(None))),
                "value_max": F.max(numeric_exprs.get(column, double(None))),
            }
            for column in df.columns
        ]
        return summarize(df, records)

    return union_all(profile_table(name, df) for name, df in tables.items())


def both_ends(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the head and tail rows, sorted by all columns (nulls last), with `side` and `place`."""
    cleaned_df = without_nan(df)
    return union_all(
        preview(cleaned_df, df.columns, count, last=side == "tail").withColumn(
            "side", F.lit(side)
        )
        for side in ("head", "tail")
    )


def preview_cells(tables: Mapping[str, DataFrame], count: int = 5) -> DataFrame:
    """Unpivot `both_ends` to one row per cell, so tables with different schemas share a report."""

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        numeric_columns = columns_of_type(df, NumericType)
        cells = explode_records(
            {
                "column_name": column,
                "column_position": position,
                "text_value": (
                    F.lit(None) if column in numeric_columns else F.col(column)
                ).cast("string"),
                "number_value": (
                    F.col(column).cast("double")
                    if column in numeric_columns
                    else double(None)
                ),
            }
            for position, column in enumerate(df.columns, 1)
        )
        return both_ends(df, count).select(
            F.lit(name).alias("table_name"), "side", "place", cells
        )

    return union_all(preview_table(name, df) for name, df in tables.items())


def catalog_summary(
    tables: Mapping[str, DataFrame], totals: DataFrame | None = None
) -> DataFrame:
    """Count the rows, columns, null/NaN values and duplicate rows of each materialized table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        metadata = {"table_name": F.lit(name), "column_count": F.lit(len(df.columns))}
        return (
            _duplicate_count(without_nan(df))
            .toDF("duplicate_rows")
            .withColumns(metadata)
        )

    duplicate_counts = union_all(profile_table(name, df) for name, df in tables.items())
    table_stats = null_counts(tables, totals).filter("column_position = 1")
    missing_cells = F.col("table_null_count").alias("missing_cells")
    return duplicate_counts.join(F.broadcast(table_stats), "table_name").select(
        "table_name", "row_count", "column_count", missing_cells, "duplicate_rows"
    )


def _duplicate_count(df: DataFrame) -> DataFrame:
    """Count duplicate rows exactly, excluding first occurrences.

    Prefilters to duplicate candidates to avoid shuffling every full row.
    """
    candidates = find_duplicate_candidates(df, *df.columns)
    row_counts = candidates.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(sum_or_zero(F.col("_copies") - 1))


def describe_numeric(
    tables: Mapping[str, DataFrame], totals: DataFrame | None = None
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        columns = columns_of_type(df, NumericType)
        quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])

        def get_quartile(index: int) -> Column:
            values = F.array(*(double(quartiles[column][index]) for column in columns))
            return F.map_from_arrays(F.lit(columns), values)[F.col("column_name")]

        column_stats = (
            compute_column_stats({name: df.select(*columns)})
            if totals is None
            else totals
        )
        numeric_stats = column_stats.filter(
            (F.col("table_name") == name) & F.col("column_name").isin(columns)
        )
        return numeric_stats.select(
            "table_name",
            "column_name",
            (F.col("row_count") - F.col("null_count")).alias("value_count"),
            "mean_value",
            "std_value",
            "min_value",
            *(
                get_quartile(index).alias(label)
                for index, label in enumerate(("p25", "p50", "p75"))
            ),
            "max_value",
        )

    numeric_tables = {
        name: df for name, df in tables.items() if columns_of_type(df, NumericType)
    }
    spark = next(iter(numeric_tables.values())).sparkSession
    tasks = {
        name: partial(profile_table, name, df) for name, df in numeric_tables.items()
    }
    return union_all(run_concurrently(spark, tasks).values())


def describe_categorical(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, exact distinct count and mode of each string column.

    Grouping by (column, value) distributes each column across all tasks. Ties for the mode
    resolve to the lowest value.
    """
    unpivoted_df, columns = unpivot_text_columns(tables)
    frequencies = unpivoted_df.groupBy("column_number", "value").count()
    summary = frequencies.groupBy("column_number").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        first_value("value", -F.col("count")).alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return attach_column_names(summary, columns).fillna(
        {"value_count": 0, "distinct_count": 0}
    )


def unpivot_text_columns(
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Unpivot string columns into (`column_number`, `value`) rows, dropping nulls.

    Also returns a list of (table name, column name) pairs indexed by `column_number`.
    """
    unpivoted_dfs, columns = [], []
    for table, df in tables.items():
        if string_columns := columns_of_type(df, StringType):
            indexed_columns = enumerate(string_columns, len(columns))
            cells = explode_records(
                {"column_number": i, "value": F.col(name)}
                for i, name in indexed_columns
            )
            unpivoted_dfs.append(df.select(cells))
            columns += [(table, name) for name in string_columns]
    return union_all(unpivoted_dfs).filter("value IS NOT NULL"), columns


def attach_column_names(
    summary: DataFrame, columns: list[tuple[str, str]]
) -> DataFrame:
    """Add table and column names to an `unpivot_text_columns` summary, with one row per column."""
    column_lookup = literal_table(
        summary.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_number int, table_name string, column_name string",
    )
    return column_lookup.join(F.broadcast(summary), "column_number", "left").drop(
        "column_number"
    )


def value_ranges(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the count, min and max of each `measure`, with values coerced to a common type."""
    ranges = [
        {
            "measure": c,
            "value_count": F.count(c),
            "min_value": F.min(c),
            "max_value": F.max(c),
        }
        for c in columns
    ]
    return summarize(df, ranges)


def link_report(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Report referential integrity per foreign key: null keys, orphans and unused parent keys.

    Child and parent keys are unioned and aggregated instead of joined. Partial aggregation then
    reduces even a hot key with a third of all rows to one row per task before the shuffle.
    """
    foreign_keys = list(foreign_keys)

    def select_keys(
        fk_index: int, table: str, column: str, is_child: bool
    ) -> DataFrame:
        return tables[table].select(
            F.lit(fk_index).alias("link"),
            F.col(column).alias("key"),
            F.lit(is_child).alias("child"),
        )

    key_dfs = []
    for fk_index, fk in enumerate(foreign_keys):
        key_dfs.append(select_keys(fk_index, fk.child_table, fk.child_column, True))
        key_dfs.append(select_keys(fk_index, fk.parent_table, fk.parent_column, False))
    key_stats = (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(
            F.count_if("child").alias("children"),
            F.bool_and("child").alias("no_parent"),
        )
    )
    has_key = F.isnotnull("key")
    child_count = F.col("children")
    is_orphan = has_key & F.col("no_parent")
    fk_stats = key_stats.groupBy("link").agg(
        F.sum(child_count).alias("child_rows"),
        F.sum(F.when(~has_key, child_count)).alias("null_rows"),
        F.sum(F.when(is_orphan, child_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(has_key & (child_count == 0)).alias("unused_parent_keys"),
    )
    fk_lookup = literal_table(
        fk_stats.sparkSession,
        [
            (fk_index, fk.child_table, fk.child_column)
            for fk_index, fk in enumerate(foreign_keys)
        ],
        "link int, child_table string, child_column string",
    )
    return fk_lookup.join(F.broadcast(fk_stats), "link", "left").drop("link").fillna(0)
