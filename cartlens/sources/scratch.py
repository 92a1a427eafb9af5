"""Intermediate tables in the shared directory configured by `spark.checkpoint.dir`.

Results that are read more than once are materialized there as Parquet. Unlike a cache, this
survives executor loss, and later scans read only the columns they need. Each scratch directory
has a unique name and is deleted when its scope or the application ends. The setting is optional
only in local mode, which falls back to the system temporary directory.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.storage import (
    join_path,
    resolve_hadoop_path,
    write_bucketed,
    write_table,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def create_session_dir(spark: SparkSession) -> str:
    """Create an empty directory that is shared by all executors and deleted on application exit."""
    session_dir = join_path(_get_shared_root(spark), f"cartlens-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, session_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return session_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a session directory that the active `scratch_scope`, if any, deletes on exit."""
    scratch_dir = create_session_dir(spark)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in scratch storage and read it back, truncating its lineage."""
    return write_table(df, create_scratch_dir(df.sparkSession))


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Stage a DataFrame already partitioned by `key` as a bucketed table, to avoid reshuffling."""
    return write_bucketed(df, create_scratch_dir(df.sparkSession), key)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Write results elsewhere: DataFrames staged inside the block cannot be read afterwards.
    """
    scoped_dirs: list[str] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
