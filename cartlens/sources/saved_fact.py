"""Read and write the analysis fact table, produced by the cleaning job for all downstream jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cartlens.functions.times import parse_timestamp
from cartlens.sources.csv_files import read_csv_table, write_csv
from cartlens.sources.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    PURCHASED_AT,
    TEXT,
    TIME,
    with_string_timestamps,
)
from cartlens.sources.storage import (
    join_path,
    read_bucketed,
    require_write_complete,
    write_bucketed,
    write_table,
)

FACT_TABLE = "analysis_fact"

# Produces files of about 12 MB, which `read_csv_table` reads without a shuffle.
CSV_ROWS_PER_FILE = 20_000


def write_fact(fact: DataFrame, target: str, by_order: bool = False) -> DataFrame:
    """Write the fact table under `target`, overwriting any previous version, and return it.

    With `by_order`, input that is already partitioned by `order_id` is bucketed by it on disk.
    Downstream jobs can then group by order or count orders without a shuffle.
    """
    df = fact.select(*FACT_COLUMNS)
    path = join_path(target, FACT_TABLE)
    return write_bucketed(df, path, "order_id") if by_order else write_table(df, path)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table under `target`, failing if it is missing or incomplete."""
    return read_bucketed(spark, join_path(target, FACT_TABLE), FACT_SCHEMA, "order_id")


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Write the fact table as CSV, for tools that cannot read Parquet."""
    write_csv(fact.select(*FACT_COLUMNS), path, CSV_ROWS_PER_FILE)


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table from a `.csv` file or a committed CSV directory, and restore its types.

    Empty strings become null and line breaks are normalized to LF. An invalid purchase timestamp
    fails the query, because all trend and churn metrics depend on it. Other invalid timestamps
    become null.
    """
    if not str(path).endswith(".csv"):
        require_write_complete(spark, path)

    def normalize_column(field: StructField) -> Column:
        if field.dataType == TIME:
            return parse_timestamp(field.name)
        if field.dataType == TEXT:
            return F.replace(F.replace(field.name, crlf, lf), cr, lf)
        return F.col(field.name)

    crlf = F.lit("\r\n")
    cr = F.lit("\r")
    lf = F.lit("\n")
    raw_fact = read_csv_table(spark, path, with_string_timestamps(FACT_SCHEMA))
    # A generator forces validation even when a query does not select the column. A filter would
    # too, but Spark reparses the whole CSV record wherever a filter references one of its fields.
    purchased_at = F.explode(F.array(parse_timestamp(PURCHASED_AT, strict=True)))
    other_cols = {
        field.name: normalize_column(field)
        for field in FACT_SCHEMA
        if field.name != PURCHASED_AT
    }
    return raw_fact.withColumn(PURCHASED_AT, purchased_at).withColumns(other_cols)
