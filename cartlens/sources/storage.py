"""Utilities for paths, completion markers and Parquet table I/O."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark writes this file last, once every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"
# Prefix of an empty marker file whose numeric suffix is the table's bucket count.
_BUCKETS_MARKER = "_buckets-"

# Spark's default, Snappy, only encodes repeated bytes, so it barely compresses IDs and free text.
PARQUET_CODEC = "zstd"


class MissingInputError(FileNotFoundError):
    """An input does not exist, or the job that writes it did not finish."""


def join_path(base_path: str, *parts: str) -> str:
    """Join path segments. Unlike `pathlib`, this preserves the '//' of a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return qualify_path(spark, first_path) == qualify_path(spark, second_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories. Fail if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def list_completed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories that have a `_SUCCESS` marker."""
    fs, pattern = resolve_hadoop_path(spark, join_path(path, "*", SUCCESS_MARKER))
    return [marker.getPath().getParent().getName() for marker in fs.globStatus(pattern)]


def require_write_complete(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if the output is missing or incomplete."""
    if not is_write_complete(spark, path):
        reason = (
            "was not written to the end" if exists(spark, path) else "does not exist"
        )
        raise MissingInputError(f"{path} {reason}; run the job that saves it first")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output, to prevent accidental data loss."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    spark_files_glob = f"{{part-*,_SUCCESS,_temporary,{_BUCKETS_MARKER}*,.*.crc}}"
    _, pattern = resolve_hadoop_path(spark, join_path(path, spark_files_glob))
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(pattern)):
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced"
        )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table after checking that its write completed."""
    require_write_complete(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(str(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any previous table, and read it back."""
    require_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(str(path), compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str
) -> DataFrame:
    """Read a Parquet table, avoiding shuffles on `key` if `write_bucketed` used the same key."""
    markers = [
        name for name in list_dir(spark, path) if name.startswith(_BUCKETS_MARKER)
    ]
    if not markers:
        return read_table(spark, path, schema)
    require_write_complete(spark, path)
    num_buckets = int(markers[0].removeprefix(_BUCKETS_MARKER))
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


def write_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like `write_table`, with one bucket per partition, for data already partitioned by `key`."""
    spark = df.sparkSession
    require_replaceable(spark, path)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = {"path": qualify_path(spark, path), "compression": PARQUET_CODEC}
    with _temp_table_name(spark) as name:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            name, "parquet", "overwrite", **options
        )
    write_marker(spark, join_path(path, f"{_BUCKETS_MARKER}{num_buckets}"))
    return read_bucketed(spark, path, df.schema, key)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which leaves its files and any DataFrames reading them intact.
    """
    name = f"cartlens_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
