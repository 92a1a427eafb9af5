"""Ingestion jobs that convert raw CSV exports to typed Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from cartlens.jobs.outputs import log_report, write_reports
from cartlens.operators.profiling import marker_counts, marker_report, null_counts
from cartlens.plans.raw_tables import typed
from cartlens.sources.catalog import Catalog, Source, load_catalog
from cartlens.sources.storage import join_path, write_table

MARKER_REPORT = "missing_markers"


def run_ingest(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Write the nine exports with parsed timestamps and return row and null counts per column.

    Duplicate rows and zip code formatting are preserved. The target can be used as the source of
    any other job, which then benefits from column pruning and skips parsing.
    """
    typed_tables = _write_typed_tables(spark, load_catalog(spark, source), target)
    return null_counts(typed_tables).drop("table_null_count")


def run_marker_ingest(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Ingest CSV exports containing null markers and report marker counts per column.

    The markers are the catalog's null tokens. An exact match, quoted or not, becomes null in any
    column; without tokens, strings such as NA are preserved. The report also includes the stored
    min and max of numeric columns, which help reveal unlisted sentinel values such as -999.
    """
    tables = _NullMarkerCountingCatalog(
        spark, load_catalog(spark, source).require_all()
    )
    typed_tables = _write_typed_tables(spark, tables, target)
    report = marker_report(tables.markers_found(), typed_tables)
    saved_report = write_table(report, join_path(target, MARKER_REPORT))
    log_report("Missing-value markers", saved_report)
    return saved_report


class _NullMarkerCountingCatalog(Catalog):
    """A catalog that counts null tokens during the first query on each CSV export.

    That query must write the whole table without a shuffle, because Spark only avoids
    double-counting metrics from retried tasks in a job's final stage.
    """

    def __init__(self, spark: SparkSession, catalog: Catalog):
        paths = {name: catalog.path_of(name) for name in catalog}
        super().__init__(spark, folder="", paths=paths, null_tokens=catalog.null_tokens)
        self._written = {name: catalog.csv_cells(name) for name in catalog}
        self._counts: dict[str, Observation] = {}

    def csv_cells(self, name: str) -> DataFrame:
        df = self._written[name]
        self._counts[name] = Observation()
        return df.observe(self._counts[name], *marker_counts(df, self.null_tokens))

    def markers_found(self) -> dict[str, dict[str, int]]:
        """Return null marker counts by table and column. Call after the tables are written."""
        return {name: observation.get for name, observation in self._counts.items()}


def _write_typed_tables(
    spark: SparkSession, tables: Catalog, target: str
) -> dict[str, DataFrame]:
    for name in tables.require_all():
        tables.require_apart(name, join_path(target, name))
    return write_reports(
        spark, target, {name: partial(typed, tables[name]) for name in tables}
    )
