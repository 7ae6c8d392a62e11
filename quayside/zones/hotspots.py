"""Demand hotspot clustering, independent of zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.operators.clustering import k_means
from quayside.operators.grid import with_bounds
from quayside.zones.shapes import with_geometry

# In degrees; under 100 metres.
_CENTROID_TOLERANCE = 0.0008


def find_hotspots(
    trips_df: DataFrame, shapes_df: DataFrame, num_clusters: int = 20
) -> DataFrame:
    """Cluster the pickups within the bounding box of all zones using k-means.

    Points outside the bounding box are treated as meter errors and excluded.
    """
    bounds_df = with_bounds(with_geometry(shapes_df))
    west, east, south, north = bounds_df.selectExpr(
        "min(min_x)", "max(max_x)", "min(min_y)", "max(max_y)"
    ).first()
    pickups_df = trips_df.selectExpr(
        "pickup_longitude AS x", "pickup_latitude AS y"
    ).filter(col("x").between(west, east) & col("y").between(south, north))
    return k_means(pickups_df, num_clusters, _CENTROID_TOLERANCE).toDF(
        "hotspot_id", "center_longitude", "center_latitude", "pickups", "squared_error"
    )
