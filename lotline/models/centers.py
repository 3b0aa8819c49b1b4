"""K-means clustering of new housing locations, weighted by dwelling count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.geometry import cell_index_sql
from lotline.runtime import checkpoint, checkpoint_observed

Point = tuple[float, float]

# Grid cell size and k-means convergence tolerance, as fractions of the points' spread.
_GRID_CELL_FRACTION = 1 / 50
_MOVE_TOLERANCE = 1 / 200
# Centers have converged when moving them to their cluster means would reduce the cost by at most this fraction.
_GAIN_TOLERANCE = 0.002


def assign_service_centers(
    permits: DataFrame, n_centers: int, seed: int = 1
) -> DataFrame:
    """Add the number and coordinates of the nearest center to each permit. Dwelling counts must be positive.

    Centers are numbered from west to east. With at most ``n_centers`` distinct points, each point becomes a center.
    """
    points, stats = checkpoint_observed(
        permits.groupBy("x", "y").agg(
            F.sum("dwellings").cast("double").alias("weight")
        ),
        n_points=F.count("*"),
        spread=F.expr("sqrt(var_pop(x) + var_pop(y))"),
    )
    coarse = (
        _fit_coarse_centers(points, n_centers, stats["spread"], seed)
        if stats["n_points"] > n_centers > 1
        else []
    )
    assigned = permits.withColumn(
        "center",
        _nearest_center(
            _refine_centers(points, coarse, min(n_centers, stats["n_points"]))
        ),
    )
    return assigned.select(
        *permits.columns, "center.center_no", "center.center_x", "center.center_y"
    )


def _weighted_mean() -> list[Column]:
    centroid = [
        F.expr(f"sum(weight * {axis}) / sum(weight) AS {axis}") for axis in "xy"
    ]
    return [*centroid, F.sum("weight").alias("weight")]


def _fit_coarse_centers(
    points: DataFrame, n_centers: int, spread: float, seed: int
) -> list[Point]:
    """Fit k-means on grid cell aggregates, so the cost of its many iterations doesn't grow with the data."""
    cell_key = [
        F.expr(cell_index_sql(axis, f"{spread * _GRID_CELL_FRACTION}D")).alias(
            f"square_{axis}"
        )
        for axis in "xy"
    ]
    cells = checkpoint(points.groupBy(*cell_key).agg(*_weighted_mean()))
    k_means = KMeans(
        k=n_centers,
        weightCol="weight",
        seed=seed,
        maxIter=100,
        tol=spread * _MOVE_TOLERANCE,
    )
    model = k_means.fit(
        cells.withColumn("features", array_to_vector(F.array("x", "y")))
    )
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _nearest_center(centers: list[Point]) -> Column:
    """Return a struct with the nearest center's squared ``distance``, number and coordinates."""
    candidates = [
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2), {center_no}, {x!r}D, {y!r}D)"
        for center_no, (x, y) in enumerate(sorted(centers), 1)
    ]
    nearest = (
        F.expr(f"least({', '.join([*candidates, 'NULL'])})")
        if candidates
        else F.lit(None)
    )
    return nearest.cast(
        "struct<distance: double, center_no: int, center_x: double, center_y: double>"
    )


def _refine_centers(
    points: DataFrame, centers: list[Point], n_centers: int
) -> list[Point]:
    """Run Lloyd's algorithm on the original points until ``n_centers`` non-empty clusters have converged.

    K-means stops once the centers barely move, regardless of the potential cost reduction, and may leave a cluster
    empty. A missing center is initialized at the point with the highest weighted cost.
    """
    while n_centers:
        clusters = (
            points.select("*", _nearest_center(centers).alias("center"))
            .groupBy("center.center_x", "center.center_y")
            .agg(
                *_weighted_mean(),
                F.expr("sum(weight * center.distance) AS cost"),
                F.expr(
                    "max(struct(weight * coalesce(center.distance, 1), x, y)) AS worst"
                ),
            )
            .collect()
        )
        centers = [
            (row.center_x, row.center_y) for row in clusters if row.center_x is not None
        ]
        if len(centers) < n_centers:
            centers.append(tuple(max(row.worst for row in clusters)[1:]))
            continue
        cost = sum(row.cost for row in clusters)
        gain = sum(
            row.weight * ((row.x - row.center_x) ** 2 + (row.y - row.center_y) ** 2)
            for row in clusters
        )
        if cost == 0 or gain <= _GAIN_TOLERANCE * cost:
            break
        centers = [(row.x, row.y) for row in clusters]
    return centers
