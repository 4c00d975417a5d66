"""K-means clustering of locations into regions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.storage import cut_lineage

Centers = list[tuple[float, float]]

_AXES = ("latitude", "longitude")


def assign_regions(
    points: DataFrame,
    regions: int = 8,
    *,
    seed: int = 1,
    tolerance: float = 0.001,
    max_iterations: int = 200,
) -> DataFrame:
    """Add ``region_no`` and its center to each row, treating ``latitude`` and ``longitude`` as planar coordinates.

    No region is empty, and there are fewer than requested only if there are too few distinct points. Each
    center is the mean of its members. At most a ``tolerance`` fraction of rows is closer to another center.
    """
    points = cut_lineage(points)
    centers = sorted(map(tuple, points.select(*_AXES).distinct().take(regions + 1)))
    if not centers:
        return _with_regions(points, [(0.0, 0.0)], [(0.0, 0.0)])
    if len(centers) > regions:
        features = points.select(array_to_vector(F.array(*_AXES)).alias("features"))
        model = KMeans(k=max(regions, 2), seed=seed, maxIter=50, tol=1e-6).fit(features)
        centers = [
            (float(latitude), float(longitude))
            for latitude, longitude in model.clusterCenters()
        ][:regions]

    # MLlib may stop early or leave a cluster empty, so check its result and iterate until convergence.
    for _ in range(max_iterations):
        centroids = _compute_centroids(points, centers)
        extra_centers = (
            _farthest_point(points, centroids) if len(centroids) < regions else []
        )
        if (
            not extra_centers
            and len(centroids) == len(centers)
            and _reassigned_fraction(points, centers, centroids) <= tolerance
        ):
            return _with_regions(points, centers, centroids)
        centers = centroids + extra_centers
    raise RuntimeError(f"the regions did not settle in {max_iterations} steps")


def _distances(centers: Centers) -> Column:
    latitude, longitude = map(F.col, _AXES)
    return F.array(
        *(
            F.hypot(latitude - center_lat, longitude - center_lon)
            for center_lat, center_lon in centers
        )
    )


def _nearest_center(centers: Centers) -> Column:
    distances = _distances(centers)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_centroids(points: DataFrame, centers: Centers) -> Centers:
    # Clamp to the cluster's range, so that the mean of identical points is exact despite rounding.
    means = (
        F.least(F.max(axis), F.greatest(F.min(axis), F.avg(axis))) for axis in _AXES
    )
    centroid_rows = points.groupBy(_nearest_center(centers)).agg(*means).collect()
    return [(latitude, longitude) for _, latitude, longitude in sorted(centroid_rows)]


def _farthest_point(points: DataFrame, centers: Centers) -> Centers:
    candidates = points.select(
        *_AXES, F.array_min(_distances(centers)).alias("distance")
    ).filter("distance > 0")
    return [
        (row.latitude, row.longitude)
        for row in candidates.orderBy(F.desc("distance"), *_AXES).take(1)
    ]


def _reassigned_fraction(
    points: DataFrame, old_centers: Centers, new_centers: Centers
) -> float:
    return points.agg(
        F.avg(
            (_nearest_center(old_centers) != _nearest_center(new_centers)).cast("int")
        )
    ).first()[0]


def _with_regions(points: DataFrame, centers: Centers, centroids: Centers) -> DataFrame:
    assigned = points.withColumn("region_no", _nearest_center(centers))
    by_axis = zip(_AXES, zip(*centroids, strict=True), strict=True)
    return assigned.withColumns(
        {
            f"center_{axis}": F.get(F.lit(list(values)), "region_no")
            for axis, values in by_axis
        }
    )
