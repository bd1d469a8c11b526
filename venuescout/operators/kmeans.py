"""Two-dimensional k-means that converges to a true fixed point with no empty clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    struct,
    when,
    width_bucket,
)

_GRID_CELLS = 96
_RANDOM_STARTS = 16
_MAX_INIT_ITERATIONS = 200

Centers = list[tuple[float, float]]


def nearest_center(centers: Centers) -> Column:
    """Return a struct with the squared `distance` from (`x`, `y`) to the nearest center, and its index as `number`."""
    xs, ys = (lit(np.array(values)) for values in zip(*centers))
    x, y = col("x"), col("y")

    def build_candidate(index: int) -> Column:
        distance = F.pow(x - xs[index], 2) + F.pow(y - ys[index], 2)
        return struct(distance.alias("distance"), lit(index).alias("number"))

    return array_min(array(*map(build_candidate, range(len(centers)))))


def _mean_point() -> Column:
    """Aggregate to the mean point, rounded so that floating-point summation order does not affect the result."""
    return struct(*(F.round(avg(axis), 3).alias(axis) for axis in "xy"))


def _summarize_by_grid_cell(points: DataFrame) -> np.ndarray:
    """Bin the points into a fixed-size grid and return each cell's mean x, mean y and count, sorted by x."""
    xmin, xmax, ymin, ymax = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if xmin is None:
        return np.empty((0, 3))
    column = width_bucket("x", lit(xmin), lit(xmax), _GRID_CELLS)
    row = width_bucket("y", lit(ymin), lit(ymax), _GRID_CELLS)
    cells = points.groupBy(column, row).agg(
        _mean_point().alias("mean"), count("*").alias("count")
    )
    return np.array(sorted(cells.select("mean.*", "count").collect()))


def _init_centers(summary: np.ndarray, k: int, seed: int) -> Centers:
    """Run weighted k-means on the summary from x-quantile and k-means++ starts, and return the lowest-cost centers."""
    cells, weights = summary[:, :2], summary[:, 2]
    rng = np.random.default_rng(seed)

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centers) ** 2).sum(axis=2)

    def init_kmeans_plus_plus() -> np.ndarray:
        chosen, sampling_weights = [], weights
        while len(chosen) < k and sampling_weights.any():
            chosen.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cells[chosen]).min(axis=1)
        return squared_distances(cells[chosen]).argmin(axis=1)

    def run_lloyd(labels: np.ndarray) -> np.ndarray:
        for _ in range(_MAX_INIT_ITERATIONS):
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centers = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            previous = labels
            labels = squared_distances(centers).argmin(axis=1)
            if (previous == labels).all():
                break
        return centers

    quantile_labels = (np.cumsum(weights) - weights / 2) * k // weights.sum()
    initial_labels = [
        quantile_labels,
        *(init_kmeans_plus_plus() for _ in range(_RANDOM_STARTS)),
    ]
    best = min(
        map(run_lloyd, initial_labels),
        key=lambda centers: weights @ squared_distances(centers).min(axis=1),
    )
    return sorted(map(tuple, best.tolist()))


def fit_centers(points: DataFrame, k: int, tolerance: float, seed: int = 0) -> Centers:
    """Fit centers to the points (`x`, `y`) until each is within `tolerance` of its cluster's mean.

    Returns `k` centers, or one per distinct point if there are fewer. Initializing from a small summary
    leaves only a few full passes, each of which collects one row per center to the driver.
    """
    summary = _summarize_by_grid_cell(points)
    centers = _init_centers(summary, k, seed) if len(summary) else []
    point = struct("x", "y")
    nearest = col("nearest")
    while centers:
        clusters = sorted(
            points.withColumn("nearest", nearest_center(centers))
            .groupBy(nearest.number.alias("number"))
            .agg(
                _mean_point().alias("mean"),
                when(
                    F.min(point) != F.max(point), F.max(struct(nearest.distance, point))
                ).alias("outlier"),
            )
            .collect()
        )
        pairs = [(centers[cluster.number], tuple(cluster.mean)) for cluster in clusters]
        new_centers = [
            mean if np.hypot(*np.subtract(mean, old)) > tolerance else old
            for old, mean in pairs
        ]
        outliers = sorted(
            (cluster.outlier for cluster in clusters if cluster.outlier), reverse=True
        )
        new_centers += [tuple(coords) for _, coords in outliers[: k - len(new_centers)]]
        if new_centers == centers:
            break
        centers = new_centers
    return centers
