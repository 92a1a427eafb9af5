"""Fit multi-start k-means for several values of k in a few passes over the data.

Spark ML fits one initialization at a time and does not accept initial centres, so ten runs take
hundreds of passes and the result depends on partitioning. Here both k-means++ initialization and
Lloyd's iterations run on Spark over all points, with each pass shared by all runs.
"""

import json
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numbers import double_sql
from cartlens.sources.scratch import stage

# Greedy k-means++ picks each centre after the first from this many sampled candidates.
_DRAWS_PER_CENTRE = 3
# Stop a run early if this many more iterations at its current rate would not beat the best cost.
_PATIENCE = 10
# Maximum over-relaxation factor for a centre update. Below 2, the cost cannot increase.
_LONGEST_STRIDE = 1.95
# Round coordinates to this many decimals so that floating-point noise does not affect sampling.
_DRAWN_DECIMALS = 7


class Clustering(NamedTuple):
    """Cluster centres in ascending order, with each cluster's size, mean and cost.

    The cost is the sum of squared distances from a cluster's points to its centre.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    def has_converged(self, tolerance: float) -> bool:
        """Check that no cluster is empty and each centre is within `tolerance` of its mean."""
        shifts = np.linalg.norm(self.means - self.centres, axis=1)
        return bool(self.sizes.all() and shifts.max() <= tolerance)

    def cluster_number(self, columns: Sequence[str]) -> Column:
        """Return the 0-based index of a row's nearest centre, with clusters ordered by mean."""
        centres = self.centres[_lexicographic_order(self.means)]
        distances = F.expr(f"array({_squared_distances_sql(columns, centres)})")
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    cluster_counts: Iterable[int],
    starts: int = 10,
    seed: int = 42,
    max_iterations: int = 300,
    tolerance: float = 5e-3,
) -> dict[int, Clustering]:
    """Cluster standardized columns and return the lowest-cost of `starts` runs for each k.

    Each k is capped at the number of distinct points. A run converges once each centre is within
    `tolerance` of its cluster's mean. Every iteration scans the table, which should be
    materialized, so runs that are unlikely to beat a converged one are stopped early.
    """
    active_models = _starts(df, columns, set(cluster_counts), starts, seed)
    best = {}
    previous_results = [None] * len(active_models)
    for iteration in range(1, max_iterations + 1):
        if not active_models:
            break
        results = zip(_measure_clusters(df, columns, active_models), previous_results)
        active_models, previous_results = [], []
        for clustering, previous in results:
            k = len(clustering.centres)
            cost = _rounded_cost(clustering)
            improvement = _rounded_cost(previous) - cost if previous else math.inf
            best_cost = _rounded_cost(best[k]) if k in best else math.inf
            if clustering.has_converged(tolerance) or iteration == max_iterations:
                if cost < best_cost:
                    best[k] = clustering
            elif cost - _PATIENCE * improvement < best_cost:
                centres = _update_centres(df, columns, clustering, previous)
                order = _lexicographic_order(centres)
                active_models.append(centres[order])
                previous_results.append(
                    Clustering(*(field[order] for field in clustering))
                )
    return dict(sorted(best.items()))


def _measure_clusters(
    df: DataFrame, columns: Sequence[str], models: list[np.ndarray]
) -> list[Clustering]:
    """Compute cluster sizes, means and costs for all models in a single pass."""
    cluster_stats = (
        _assign_clusters(df.select(*columns), columns, models)
        .groupBy("model", "cluster")
        .agg(F.count("*"), F.sum("cost"), *map(F.avg, columns))
    )
    results = [
        Clustering(c, np.zeros(len(c), int), c.copy(), np.zeros(len(c))) for c in models
    ]
    for model_id, cluster_id, size, cost, *mean in cluster_stats.collect():
        _, sizes, means, costs = results[model_id]
        sizes[cluster_id], means[cluster_id], costs[cluster_id] = size, mean, cost
    return results


def _update_centres(
    df: DataFrame,
    columns: Sequence[str],
    clustering: Clustering,
    previous: Clustering | None,
) -> np.ndarray:
    """Move each centre to or past its mean, reseeding one empty cluster at the farthest point."""
    centres = clustering.means + (
        _overrelaxation_step(clustering, previous) if previous else 0
    )
    if not clustering.sizes.all():
        distance = F.expr(
            f"least({_squared_distances_sql(columns, clustering.centres)}, NULL)"
        )
        farthest_point = df.select(*columns).orderBy(distance.desc(), *columns).first()
        centres[clustering.sizes.argmin()] = farthest_point
    return centres


def _overrelaxation_step(current: Clustering, previous: Clustering) -> np.ndarray:
    """Return the overshoot past each mean, which speeds up convergence when means keep drifting.

    The factor is estimated by the secant method, from how much the previous step reduced the
    residual between centre and mean.
    """
    step = current.centres - previous.centres
    residual = current.means - current.centres
    reduction = (step * (previous.means - previous.centres - residual)).sum(axis=1)
    step_sq = (step**2).sum(axis=1)
    factor = step_sq / np.maximum(reduction, step_sq / _LONGEST_STRIDE).clip(
        min=np.finfo(float).tiny
    )
    return residual * (factor.clip(min=1) - 1)[:, None]


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], models: list[np.ndarray]
) -> DataFrame:
    """Return one row per point and `model`, with the nearest `cluster` and the point's `cost`."""
    num_dims = len(columns)
    max_k = max(map(len, models))
    # Embed the centres as data in the plan so that all iterations reuse the same generated code.
    centres_json = json.dumps([centres.ravel().tolist() for centres in models])
    models_sql = f"posexplode(from_json('{centres_json}', 'array<array<double>>')) AS (model, centres)"
    distances = {
        f"distance_{i}": _squared_distance_sql(
            columns, [f"get(centres, {i * num_dims + j})" for j in range(num_dims)]
        )
        for i in range(max_k)
    }
    when_clauses = " ".join(f"WHEN {name} THEN {i}" for i, name in enumerate(distances))
    return (
        df.selectExpr("*", models_sql)
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in distances.items()))
        .selectExpr("*", f"least({', '.join(distances)}, NULL) AS cost")
        .selectExpr(
            *df.columns, "model", "cost", f"CASE cost {when_clauses} END AS cluster"
        )
    )


def _starts(
    df: DataFrame,
    columns: Sequence[str],
    cluster_counts: set[int],
    starts: int,
    seed: int,
) -> list[np.ndarray]:
    """Initialize each k and run with greedy k-means++. A smaller k reuses a run's first centres."""
    scale = 10.0**_DRAWN_DECIMALS
    rounded = [F.rint(F.col(name) * scale) / scale for name in columns]
    points = stage(df.groupBy(*rounded).count().toDF(*columns, "count"))
    initial_points = points.selectExpr(
        "*", f"explode(sequence(0, {starts - 1})) AS model", "1D AS cost"
    )
    models = [
        sample[:1]
        for sample in _sample_weighted_points(initial_points, columns, seed, step=0)
    ]
    if not models:
        return []
    for step in range(1, max(cluster_counts)):
        samples = _sample_weighted_points(
            _assign_clusters(points, columns, models), columns, seed, step
        )
        if not samples:
            break
        candidates = [
            np.vstack([centres, point])
            for centres, sample in zip(models, samples)
            for point in sample
        ]
        results = _measure_clusters(df, columns, candidates)
        models = [
            min(results[offset : offset + _DRAWS_PER_CENTRE], key=_rounded_cost).centres
            for offset in range(0, len(results), _DRAWS_PER_CENTRE)
        ]
    k_values = sorted({min(k, len(models[0])) for k in cluster_counts} - {0})
    return [
        centres[:k][_lexicographic_order(centres[:k])]
        for k in k_values
        for centres in models
    ]


def _sample_weighted_points(
    points: DataFrame, columns: Sequence[str], seed: int, step: int
) -> list[np.ndarray]:
    """Sample points per model, weighted by `count * cost`. Skip models whose weights are all 0.

    Each point gets an exponentially distributed key derived from a hash, and the smallest key is
    selected. This takes a single aggregation and is independent of row order and partitioning.
    """
    columns_sql = ", ".join(columns)

    def sample_point(draw: int) -> Column:
        uniform = f"(hash({seed}, {step}, {draw}, model, {columns_sql}) + 2147483648.5D) / 4294967296D"
        return F.expr(
            f"min(struct(-ln({uniform}) / (count * cost), array({columns_sql}) AS p)).p"
        )

    samples = (
        points.filter("cost > 0")
        .groupBy("model")
        .agg(*map(sample_point, range(_DRAWS_PER_CENTRE)))
    )
    return [np.array(row[1:]) for row in sorted(samples.collect())]


def _lexicographic_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort points lexicographically by coordinate."""
    return np.lexsort(points.round(9).T[::-1])


def _rounded_cost(clustering: Clustering) -> float:
    """Return the total cost, rounded to drop digits that depend on summation order."""
    return float(f"{clustering.costs.sum():.9e}")


def _squared_distances_sql(columns: Sequence[str], centres: np.ndarray) -> str:
    """Build comma-separated SQL expressions for a row's squared distance to each fixed centre."""
    return ", ".join(
        _squared_distance_sql(columns, [*map(double_sql, centre)]) for centre in centres
    )


def _squared_distance_sql(columns: Sequence[str], centre: Sequence[str]) -> str:
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(columns, centre, strict=True)
    )
