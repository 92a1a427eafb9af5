"""Significance tests, correlations and least squares, each from one aggregation of moments."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column
from cartlens.functions.numbers import ratio, sum_or_zero
from cartlens.functions.probability import f_p_value, student_t_p_value
from cartlens.operators.cleaning import drop_null_rows
from cartlens.operators.frames import attach_scalars, literal_table
from cartlens.sources.scratch import stage

SIGNIFICANCE_LEVEL = 0.05

# Relative tolerance for floating-point error in a computed moment.
_ROUNDING_TOLERANCE = 1e-13
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-11
# Per-batch statistics for a column pair: count, means, centred sums of products, min and max.
_MOMENTS = ["pair", "n", "x", "y", "xx", "yy", "xy", "min_x", "max_x", "min_y", "max_y"]


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `NAME_z` z-score for each given column of a materialized DataFrame.

    Uses the population standard deviation. Constant columns yield 0, and nulls are preserved.
    """
    moments = {}
    for name in columns:
        moments[f"_{name}_mean"] = F.avg(name)
        moments[f"_{name}_spread"] = F.stddev_pop(name)

    def z_score(name: str) -> Column:
        value = F.col(name)
        mean = F.col(f"_{name}_mean")
        stddev = F.col(f"_{name}_spread")
        has_variance = stddev > F.abs(mean) * _ROUNDING_TOLERANCE
        return F.when(has_variance, (value - mean) / stddev).when(
            value.isNotNull(), 0.0
        )

    z_scores = [z_score(name).alias(f"{name}_z") for name in columns]
    return attach_scalars(df, **moments).select(*df.columns, *z_scores)


def group_moments(value: ColumnOrName, **groups: Column) -> list[Column]:
    """Return per-group count, mean and squared standard error aggregates for `welch_test`."""
    samples = {
        name: F.when(condition, as_column(value)) for name, condition in groups.items()
    }
    return [
        *(F.count(sample).alias(f"{name}_rows") for name, sample in samples.items()),
        *(F.avg(sample).alias(f"{name}_mean") for name, sample in samples.items()),
        *(
            _squared_standard_error(sample).alias(f"{name}_error")
            for name, sample in samples.items()
        ),
    ]


def pair_moments(x: str, y: str) -> list[Column]:
    """Return the aggregates for `pearson_test` and `linear_fit`, ignoring incomplete pairs."""
    is_complete = F.isnotnull(x) & F.isnotnull(y)
    xs = F.when(is_complete, F.col(x))
    ys = F.when(is_complete, F.col(y))
    slope = F.when(_is_non_constant(xs), ratio(F.covar_pop(xs, ys), F.var_pop(xs)))
    return [
        F.count(xs).alias("pair_count"),
        F.when(F.count(xs) > 2, _correlation(xs, ys)).alias("r"),
        slope.alias("slope"),
        (F.avg(ys) - slope * F.avg(xs)).alias("intercept"),
    ]


def welch_test(
    df: DataFrame,
    value: ColumnOrName,
    totals: DataFrame | None = None,
    **groups: Column,
) -> DataFrame:
    """Run Welch's two-sided t-test on the first group's mean minus the second's.

    Each keyword maps a group name to its filter condition. Returns one row with `NAME_rows` and
    `NAME_mean` per group, `t_statistic`, `degrees_of_freedom`, `p_value` and `significant`. The
    last four are null if a group has fewer than two rows or both groups are constant.
    Pass a row of precomputed `group_moments` as `totals` to avoid scanning `df`.
    """
    first, second = groups
    moments = df.agg(*group_moments(value, **groups)) if totals is None else totals
    squared_se = F.col(f"{first}_error") + F.col(f"{second}_error")
    dof_terms = [
        ratio(F.pow(f"{name}_error", 2), F.col(f"{name}_rows") - 1) for name in groups
    ]
    test_stats = moments.select(
        *(f"{name}_{stat}" for stat in ("rows", "mean") for name in groups),
        ratio(
            F.col(f"{first}_mean") - F.col(f"{second}_mean"), F.sqrt(squared_se)
        ).alias("t_statistic"),
        ratio(F.pow(squared_se, 2), dof_terms[0] + dof_terms[1]).alias(
            "degrees_of_freedom"
        ),
    )
    return _with_significance(
        test_stats, student_t_p_value("t_statistic", "degrees_of_freedom")
    )


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """Run a one-way ANOVA for a difference in group means, excluding rows with nulls.

    Returns one row with `observations`, `group_count`, `f_statistic`, `eta_squared` (the
    between-group share of variance), `p_value` and `significant`. The last four are null if there
    are fewer than two groups or every group is constant.
    """
    groups = drop_null_rows(df, [group, value]).groupBy(F.col(group).alias("group"))
    moments = groups.agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.var_pop(value)).alias("variance"),
    )
    n, mean = F.col("n"), F.col("mean")
    sums = attach_scalars(stage(moments), centre=ratio(F.sum(n * mean), F.sum(n))).agg(
        sum_or_zero(n).alias("observations"),
        F.count("*").alias("group_count"),
        F.when(F.count("*") > 1, F.sum(n * F.pow(mean - F.col("centre"), 2))).alias(
            "between"
        ),
        F.sum(n * F.col("variance")).alias("within"),
    )
    ss_between = F.col("between")
    ss_within = F.col("within")
    dof_between = F.col("group_count") - 1
    dof_within = F.col("observations") - F.col("group_count")
    test_stats = sums.select(
        "observations",
        "group_count",
        ratio(ss_between * dof_within, ss_within * dof_between).alias("f_statistic"),
        ratio(ss_between, ss_between + ss_within).alias("eta_squared"),
    )
    return _with_significance(
        test_stats, f_p_value("f_statistic", dof_between, dof_within)
    )


def pearson_test(
    df: DataFrame, x: str, y: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return one row with `pair_count`, Pearson's `r`, its two-sided `p_value` and `significant`.

    The last three are null if there are fewer than three complete pairs or a column is constant.
    Pass a row of precomputed `pair_moments` as `totals` to avoid scanning `df`.
    """
    moments = (
        drop_null_rows(df, [x, y]).agg(*pair_moments(x, y))
        if totals is None
        else totals
    )
    r, dof = F.col("r"), F.col("pair_count") - 2
    t_statistic = r * F.sqrt(ratio(dof, (1 - r) * (1 + r)))
    p_value = F.when(F.abs(r) == 1, 0.0).otherwise(student_t_p_value(t_statistic, dof))
    return _with_significance(moments.select("pair_count", "r"), p_value)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` and `pair_count` for each column pair, using pairwise-complete rows.

    Each pair has its own complete rows and so its own moments. That is too many aggregates for
    Spark's code generation, so NumPy computes them per batch and Spark merges the results.
    """
    pairs = list(combinations(columns, 2))

    def compute_batch_moments(batches):
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in columns
            }
            rows = []
            for pair_id, names in enumerate(pairs):
                is_complete = ~np.isnan(values[names[0]]) & ~np.isnan(values[names[1]])
                if is_complete.any():
                    x, y = (values[name][is_complete] for name in names)
                    dx, dy = x - x.mean(), y - y.mean()
                    moments = [len(x), x.mean(), y.mean(), dx @ dx, dy @ dy, dx @ dy]
                    rows.append([pair_id, *moments, x.min(), x.max(), y.min(), y.max()])
            yield pa.record_batch(
                list(np.reshape(rows, (-1, len(_MOMENTS))).T), _MOMENTS
            )

    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    partials = numeric_df.mapInArrow(
        compute_batch_moments, ", ".join(f"{name} double" for name in _MOMENTS)
    )
    pair_window = "OVER (PARTITION BY pair)"
    offsets = [
        f"{v} - sum(n * {v}) {pair_window} / sum(n) {pair_window} AS d{v}" for v in "xy"
    ]
    xx, yy, xy = (
        F.expr(f"sum({a}{b} + n * d{a} * d{b})") for a, b in ("xx", "yy", "xy")
    )
    both_non_constant = F.expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y)")
    r = _checked_correlation(ratio(xy, F.sqrt(xx) * F.sqrt(yy)), both_non_constant)
    correlations = (
        partials.selectExpr("*", *offsets)
        .groupBy("pair")
        .agg(F.sum("n").cast("bigint").alias("pair_count"), r.alias("r"))
    )
    all_pairs = literal_table(
        df.sparkSession,
        [(i, x, y) for i, (x, y) in enumerate(pairs)],
        "pair double, measure_x string, measure_y string",
    )
    matrix = all_pairs.join(F.broadcast(correlations), "pair", "left")
    return matrix.drop("pair").fillna({"pair_count": 0})


def linear_fit(
    df: DataFrame, x: str, y: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return one row with `pair_count` and the least-squares fit of y on x (null if x is constant).

    Pass a row of precomputed `pair_moments` as `totals` to avoid scanning `df`.
    """
    moments = (
        drop_null_rows(df, [x, y]).agg(*pair_moments(x, y))
        if totals is None
        else totals
    )
    return moments.select("pair_count", "slope", "intercept")


def least_squares(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares on complete rows and return one row per `term`, intercept first.

    Spark aggregates the covariances in one pass, which leaves a system with one equation per
    predictor. If it has no unique solution, `coefficient` and `r_squared` are null, whereas Spark
    ML's regression would silently pick one of the solutions.
    """
    names = [*predictors, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    moments = drop_null_rows(df, names).agg(
        F.count("*"),
        F.array(*map(F.avg, names)),
        F.array(*map(_is_non_constant, names)),
        F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)),
    )
    row_count, means, has_variance, covariances = moments.first()

    coefficients, r_squared = [None] * len(names), None
    if all(has_variance[:-1]):
        matrix = np.empty((len(names), len(names)))
        for (i, j), covariance in zip(pairs, covariances):
            matrix[i, j] = matrix[j, i] = covariance
        slopes = _solve_normal_equations(matrix[:-1, :-1], matrix[:-1, -1])
        if slopes is not None:
            coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
            r_squared = (
                float(slopes @ matrix[:-1, -1] / matrix[-1, -1])
                if has_variance[-1]
                else None
            )

    terms = zip(["intercept", *predictors], coefficients)
    return literal_table(
        df.sparkSession,
        [(term, coefficient, row_count, r_squared) for term, coefficient in terms],
        "term string, coefficient double, row_count bigint, r_squared double",
    )


def _solve_normal_equations(
    covariances: np.ndarray, target_cov: np.ndarray
) -> np.ndarray | None:
    """Solve the normal equations on the correlation scale, so units cannot mask collinearity."""
    stddevs = np.sqrt(np.diag(covariances))
    correlations = covariances / np.outer(stddevs, stddevs)
    if not np.isfinite(correlations).all():
        return None
    if np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE:
        return None
    return np.linalg.solve(correlations, target_cov / stddevs) / stddevs


def _is_non_constant(value: ColumnOrName) -> Column:
    """Check min < max, since a constant column's merged variance may not be exactly 0."""
    return F.min(value) < F.max(value)


def _squared_standard_error(value: Column) -> Column:
    """Aggregate to the squared standard error of the mean, or null for fewer than two values."""
    n = F.count(value)
    return F.when(_is_non_constant(value), ratio(F.var_samp(value), n)).when(n > 1, 0.0)


def _correlation(x: Column, y: Column) -> Column:
    """Aggregate complete pairs to Pearson's r, or null where `corr` would divide by zero."""
    r = ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return _checked_correlation(r, _is_non_constant(x) & _is_non_constant(y))


def _checked_correlation(r: Column, both_non_constant: Column) -> Column:
    """Round r to 1 or -1 when within tolerance; return null for NaN or a constant column."""
    rounded_r = F.when(F.abs(r) > 1 - _ROUNDING_TOLERANCE, F.signum(r)).otherwise(r)
    return F.when(both_non_constant & ~F.isnan(r), rounded_r)


def _with_significance(df: DataFrame, p_value: Column) -> DataFrame:
    result = df.withColumn("p_value", p_value)
    return result.withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)
