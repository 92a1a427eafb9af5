"""Catalog of the nine raw tables in a source directory."""

from collections.abc import Collection, Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.csv_files import (
    cast_string_columns,
    read_csv_as_strings,
    read_csv_table,
)
from cartlens.sources.schemas import RAW_SCHEMAS, TABLE_NAMES, TYPED_SCHEMAS
from cartlens.sources.storage import (
    MissingInputError,
    exists,
    is_same_path,
    join_path,
    read_table,
)

Tables = Mapping[str, DataFrame]


class Catalog(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each loaded lazily with its declared schema.

    A table in `folder` is either a raw export named `NAME.parquet` or `NAME.csv` (a single file or
    a directory), or a typed table named `NAME` written by the ingest job. `paths` overrides the
    location of exports with other names, and `null_tokens` lists the strings, such as NA, that
    represent null in CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str] | None = None,
        null_tokens: Collection[str] = (),
    ):
        if unknown := set(paths or ()) - set(TABLE_NAMES):
            raise ValueError(
                f"Unknown tables {sorted(unknown)}; expected some of {TABLE_NAMES}"
            )
        self._spark = spark
        self._folder = str(folder)
        self._paths = dict(paths or {})
        self.null_tokens = tuple(null_tokens)
        self._opened: dict[str, DataFrame] = {}
        self._cells: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def require_all(self) -> Self:
        """Fail fast with a single error that lists every missing table."""
        errors = []
        for name in self:
            try:
                self[name]
            except MissingInputError as error:
                errors.append(str(error))
        if errors:
            raise MissingInputError("\n".join(errors))
        return self

    def require_apart(self, name: str, *output_paths: str) -> None:
        """Raise `ValueError` if any output path would overwrite the input table."""
        path = self.path_of(name)
        if any(
            is_same_path(self._spark, path, output_path) for output_path in output_paths
        ):
            raise ValueError(f"The job would overwrite its own input {path}")

    def csv_cells(self, name: str) -> DataFrame:
        """Read a CSV export as string columns, preserving null tokens."""
        if name not in self._cells:
            if not (path := self.path_of(name)).endswith(".csv"):
                raise MissingInputError(
                    f"Input {name} must be a CSV export, but is {path}"
                )
            self._cells[name] = read_csv_as_strings(
                self._spark, path, RAW_SCHEMAS[name].names
            )
        return self._cells[name]

    def path_of(self, name: str) -> str:
        """Resolve the table's input path."""
        stem = join_path(self._folder, name)
        default_paths = [f"{stem}.parquet", f"{stem}.csv", stem]
        candidates = (
            [join_path(self._paths[name])] if name in self._paths else default_paths
        )
        for path in candidates:
            if exists(self._spark, path):
                return path
        raise MissingInputError(
            f"Input {name} is missing; tried {', '.join(candidates)}"
        )

    def _open(self, name: str) -> DataFrame:
        path = self.path_of(name)
        schema = RAW_SCHEMAS[name]
        if path.endswith(".parquet"):
            return self._spark.read.schema(schema).parquet(path)
        if path.endswith(".csv") and self.null_tokens:
            return cast_string_columns(self.csv_cells(name), schema, self.null_tokens)
        if path.endswith(".csv"):
            return read_csv_table(self._spark, path, schema)
        return read_table(self._spark, path, TYPED_SCHEMAS[name])


Source = str | Catalog


def load_catalog(spark: SparkSession, source: Source) -> Catalog:
    """Create a catalog for a source directory, or return an existing catalog unchanged."""
    return source if isinstance(source, Catalog) else Catalog(spark, source)
