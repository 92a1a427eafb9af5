"""Parquet tables written in numbered batches, for streaming and incremental loads.

Each batch is a single Spark write to its own directory and becomes visible only once that write
completes. A partial batch is therefore ignored until it is retried, and replaying a batch is
idempotent. Each table supports a single writer and any number of concurrent readers.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlens.sources.storage import (
    MissingInputError,
    list_completed_dirs,
    is_write_complete,
    join_path,
    stored_bytes,
    write_table,
)

SNAPSHOT_INTERVAL = 20
SNAPSHOT_GROWTH_RATIO = 0.25


class AppendTable:
    """An append-only table written in batches.

    Passing `schema` skips schema inference and allows a table with no batches to be read as empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. Compatible with `foreachBatch`."""
        path = self._path("batch", batch_id)
        if is_write_complete(self.spark, path):
            # A streaming query commits its state only if the batch is fully evaluated.
            df.write.format("noop").mode("overwrite").save()
        else:
            write_table(df, path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read("batch", self._numbers("batch")).drop("batch")

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._numbers("batch") + self._numbers("snapshot"), default=-1)

    def _path(self, kind: str, batch_id: int) -> str:
        return join_path(self.folder, f"{kind}={batch_id}")

    def _numbers(self, kind: str) -> list[int]:
        names = list_completed_dirs(self.spark, self.folder)
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith(f"{kind}=")
        )

    def _read(self, kind: str, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids and self.schema is None:
            raise MissingInputError(f"{self.folder} has no finished batch")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        if batch_ids:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*(self._path(kind, batch_id) for batch_id in batch_ids))


class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch upserts rows by key.

    A batch writes only its own rows, and readers select the latest version of each key. To keep
    reads cheap, the table is compacted into a snapshot once `snapshot_every` batches have
    accumulated and their size reaches `snapshot_growth` times that of the last snapshot. This keeps
    the total compaction cost proportional to the volume of changes, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        snapshot_growth: float = SNAPSHOT_GROWTH_RATIO,
    ):
        super().__init__(spark, folder)
        self.key = key
        self.snapshot_every = snapshot_every
        self.snapshot_growth = snapshot_growth

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, whose keys must be unique. Compatible with `foreachBatch`."""
        super().write(df, batch_id)
        snapshot_ids, batch_ids = self._live_parts()
        if len(batch_ids) < self.snapshot_every:
            return
        if self._bytes("batch", batch_ids) >= self.snapshot_growth * self._bytes(
            "snapshot", snapshot_ids
        ):
            write_table(self.read(), self._path("snapshot", batch_ids[-1]))

    def read(self) -> DataFrame:
        """Return one merged row per key. Null is treated as a regular key value."""
        snapshot_ids, batch_ids = self._live_parts()
        snapshot = (
            self._read("snapshot", snapshot_ids).drop("snapshot")
            if snapshot_ids
            else None
        )
        if snapshot is not None and not batch_ids:
            return snapshot
        changes = self._read("batch", batch_ids)
        if snapshot is None and len(batch_ids) == 1:
            return changes.drop("batch")
        return self._merged(snapshot, changes)

    def versions(self) -> DataFrame:
        """Scan the current rows without a shuffle. Superseded versions may be included."""
        active_parts = zip(("snapshot", "batch"), self._live_parts())
        dfs = [self._read(kind, ids).drop(kind) for kind, ids in active_parts if ids]
        return reduce(DataFrame.unionByName, dfs)

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for retention cleanup."""
        snapshot_ids, batch_ids = self._live_parts()
        return [
            self._path(kind, batch_id)
            for kind, active_ids in (("snapshot", snapshot_ids), ("batch", batch_ids))
            for batch_id in self._numbers(kind)
            if batch_id not in active_ids
        ]

    def _bytes(self, kind: str, batch_ids: Sequence[int]) -> int:
        return sum(
            stored_bytes(self.spark, self._path(kind, batch_id))
            for batch_id in batch_ids
        )

    def _live_parts(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of all subsequent batches."""
        snapshot_ids = self._numbers("snapshot")[-1:]
        return snapshot_ids, [
            n for n in self._numbers("batch") if n > max(snapshot_ids, default=-1)
        ]

    def _merged(self, snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changes.drop("batch").columns), "batch")
        latest = changes.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")
        if snapshot is None:
            return latest
        join_condition = snapshot[self.key].eqNullSafe(latest[self.key])
        return snapshot.join(latest, join_condition, "left_anti").unionByName(latest)


class AggregateTable(UpsertTable):
    """A keyed table that combines each batch's partial aggregates instead of replacing rows.

    `totals` maps each column to its aggregate function, such as `F.sum` or `F.max`, so the writer
    never needs to read back or track previously written values.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        totals: Mapping[str, Callable[[str], Column]],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        snapshot_growth: float = SNAPSHOT_GROWTH_RATIO,
    ):
        super().__init__(spark, folder, key, snapshot_every, snapshot_growth)
        self.totals = totals

    def _merged(self, snapshot: DataFrame | None, changes: DataFrame) -> DataFrame:
        partials = (
            changes if snapshot is None else changes.drop("batch").unionByName(snapshot)
        )
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.totals.items()
        ]
        return partials.groupBy(self.key).agg(*agg_exprs)
