"""Filter, deduplicate, impute and clip DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import clip, double, nan_to_null
from cartlens.operators.quantiles import exact_quantiles
from cartlens.operators.skew import rows_per_task

# Column holding the number of duplicates that a collapsed row represents.
COPIES = "copies"

CLIP_QUANTILES = (0.01, 0.99)


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping missing and repeated names."""
    existing_columns = set(df.columns)
    return df.select(
        *(name for name in dict.fromkeys(columns) if name in existing_columns)
    )


def convert_columns(
    df: DataFrame, columns: Iterable[str], converter: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns, if any, with `converter(name)`."""
    converted = {name: converter(name) for name in columns}
    return df.withColumns(converted) if converted else df


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return convert_columns(df, float_columns, nan_to_null)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Unlike `dropna`, these filters are pushed down to scans and turn left joins into inner joins.
    """
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df


def dedup_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicate rows, comparing only the `key` columns if given."""
    return df.dropDuplicates(None if key is None else list(key))


def collapse_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collapse identical rows into one row per key, with the row count in `COPIES`.

    Joining collapsed tables multiplies the counts instead of fanning out rows. Non-key columns
    are packed into one struct, which is much cheaper than aggregating each separately but prevents
    column pruning, so select the required columns first.
    """
    copies = F.count("*").alias(COPIES)
    value_columns = [name for name in df.columns if name not in key]
    if not value_columns:
        return df.groupBy(*key).agg(copies)
    packed = df.select(*key, F.struct(*value_columns).alias("row"))
    collapsed = packed.groupBy(*key).agg(F.first("row").alias("row"), copies)
    return collapsed.select(*key, "row.*", COPIES)


def expand_duplicates(df: DataFrame, rebalance: bool = False) -> DataFrame:
    """Undo `collapse_duplicates`. With `rebalance`, spread high-count rows across partitions."""
    max_chunk_size = rows_per_task(df.sparkSession)
    copies = F.col(COPIES)
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(max_chunk_size)))
    )
    if rebalance:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    chunk_size = F.least(copies - F.col("_start"), F.lit(max_chunk_size)).cast("int")
    expanded = chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    )
    return expanded.drop(COPIES, "_start", "_copy")


def fill_constants(df: DataFrame, values: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls with a constant per column, ignoring columns that do not exist."""
    fill_values = {name: value for name, value in values.items() if name in df.columns}
    return df.fillna(fill_values) if fill_values else df


def impute_median(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Impute missing values in a materialized table with exact column medians, as doubles."""
    medians = exact_quantiles(df, columns, [0.5], weight)
    return fill_numeric(df, {name: median for name, (median,) in medians.items()})


def fill_numeric(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast each named column to double and replace null and NaN with its fill value."""

    def fill_column(name: str) -> Column:
        return F.coalesce(nan_to_null(F.col(name).cast("double")), double(values[name]))

    return convert_columns(df, values, fill_column)


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> DataFrame:
    """Clip each given column of a materialized table to its exact lower and upper quantiles."""
    return clip_columns(df, exact_quantiles(df, columns, quantiles))


def clip_columns(
    df: DataFrame, bounds: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Clip each named column to its lower and upper bound."""
    return convert_columns(
        df, bounds, lambda name: clip(nan_to_null(name), *bounds[name])
    )
