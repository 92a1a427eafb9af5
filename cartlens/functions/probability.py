"""Tail probabilities for significance tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column

MIN_PROBABILITY = 1e-300


def student_t_p_value(
    statistic: ColumnOrName, degrees_of_freedom: ColumnOrName
) -> Column:
    """Return the two-sided Student's t p-value, accurate down to 1e-300 and 0 below that."""
    return f_p_value(F.pow(statistic, 2), F.lit(1), degrees_of_freedom)


def f_p_value(statistic: ColumnOrName, dfn: ColumnOrName, dfd: ColumnOrName) -> Column:
    """Return the upper-tail F p-value, accurate down to 1e-300 and 0 below that.

    With `dfn` and `dfd` degrees of freedom between and within groups, this is the regularized
    incomplete beta function I(dfd / (dfd + dfn * F); dfd / 2, dfn / 2). With billions of rows and
    a small F, the first argument loses precision near 1, so the complementary form is used for
    F < 1. The p-value is then large enough to avoid catastrophic cancellation in the subtraction.
    """
    dfn = as_column(dfn).cast("double")
    dfd = as_column(dfd).cast("double")
    scaled = as_column(statistic) * dfn
    lower_tail = _regularized_beta(scaled / (dfd + scaled), dfn / 2, dfd / 2)
    upper_tail = _regularized_beta(dfd / (dfd + scaled), dfd / 2, dfn / 2)
    return (
        F.when(scaled.isNull() | dfd.isNull(), None)
        .when(as_column(statistic) < 1, 1 - lower_tail)
        .when(upper_tail < MIN_PROBABILITY, 0.0)
        .otherwise(upper_tail)
    )


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function.

    Spark SQL has no built-in equivalent, but Apache Commons Math is on every Spark classpath.
    """
    beta_class = F.lit("org.apache.commons.math3.special.Beta")
    return F.java_method(beta_class, F.lit("regularizedBeta"), x, a, b).cast("double")
