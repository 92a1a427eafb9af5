"""Helpers for column arguments and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last.

    Aggregating it with `min` selects a group's first row using map-side pre-aggregation, whereas
    a window would shuffle the whole group to one task.
    """
    fields = []
    for position, column in enumerate(map(as_column, columns)):
        fields += [
            column.isNull().alias(f"missing_{position}"),
            column.alias(f"key_{position}"),
        ]
    return F.struct(*fields)
