"""Flags, labels and bins for classifying orders and customers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column

CHURN_DAYS = 90
CHURNED, ACTIVE = "Churned", "Active"
LATE, ON_TIME = "Late", "On-Time"
UNKNOWN = "Unknown"


def category_name(english_name: ColumnOrName, original_name: ColumnOrName) -> Column:
    """Return the English category name, falling back to the original name, then 'Unknown'."""
    return F.coalesce(english_name, original_name, F.lit(UNKNOWN))


def is_late(delay: ColumnOrName = "delay") -> Column:
    """Return whether delivery was strictly after the estimate, or null if the delay is null.

    Estimates are midnight timestamps, so a delivery at 09:00 on the estimated date is late.
    """
    return as_column(delay) > 0


def late_flag(delay: ColumnOrName = "delay") -> Column:
    """Return 1 for a late delivery and 0 otherwise, including when the delay is null."""
    return F.when(is_late(delay), 1).otherwise(0)


def timeliness(delay: ColumnOrName = "delay") -> Column:
    """Label a delivery as 'Late' or 'On-Time', or as 'Unknown' if the delay is null."""
    late = is_late(delay)
    return F.when(late, LATE).when(~late, ON_TIME).otherwise(UNKNOWN)


def churn_flag(
    recency: ColumnOrName,
    churn_days: int = CHURN_DAYS,
    labels: tuple = (CHURNED, ACTIVE),
) -> Column:
    """Return the first label if recency exceeds `churn_days`, else the second (even if null)."""
    churned, active = labels
    return F.when(as_column(recency) > churn_days, churned).otherwise(active)


def fixed_bins(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the value's bin as a struct of `band` (1-based) and `label`, or null if out of range.

    Each bin excludes its lower edge and includes its upper edge.
    """
    value = as_column(value)
    bin_expr = F.when(value <= edges[0], None)
    for band, ((_, high), label) in enumerate(
        zip(pairwise(edges), labels, strict=True), 1
    ):
        bin_expr = bin_expr.when(
            value <= high,
            F.struct(F.lit(band).alias("band"), F.lit(label).alias("label")),
        )
    return bin_expr


def bin_label(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Format bin edges as a label such as '8-12', rounding half to even to integers."""
    return F.concat_ws(
        "-", F.rint(low).try_cast("bigint"), F.rint(high).try_cast("bigint")
    )
