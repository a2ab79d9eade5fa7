"""Select deployment sites by k-means clustering of ride start locations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbline.functions.geo import cell_columns, has_gps_fix
from kerbline.runtime.scratch import materialize
from kerbline.schemas import INT, LONG, NUMBER, make_struct
from kerbline.sources.tables import create_local_df

SITE_SCHEMA = make_struct(site_no=INT, site_lat=NUMBER, site_lng=NUMBER, rides=LONG)

# Most clustering runs on cells of about 100 metres, whose count does not grow with ride volume.
GRID_CELLS_PER_DEGREE = 1000

# Converged once moving every site to its centroid would cut the cost by at most this fraction.
CONVERGENCE_TOLERANCE = 0.005

# Below this mean squared distance, in square degrees, the remaining cost is floating-point error.
_NEGLIGIBLE_COST = 1e-20

Point = tuple[float, float]


def find_deployment_sites(rides: DataFrame, max_sites: int = 50) -> DataFrame:
    """Return up to ``max_sites`` sites in coordinate order, with counts of their nearest starts.

    Distance is Euclidean, in degrees. Sites are fitted on a weighted grid, then refined against
    all ride starts until convergence, which usually takes one pass.
    """
    starts = rides.filter(has_gps_fix("start_lat", "start_lng")).select(
        "start_lat", "start_lng"
    )
    sites = _fit_grid_kmeans(starts, max_sites)
    clusters = _compute_cluster_stats(starts, sites)
    while not _has_converged(clusters):
        sites = sorted(
            {_compute_centroid(sites[cluster.site], cluster) for cluster in clusters}
        )
        clusters = _compute_cluster_stats(starts, sites)
    rows = [
        (site_no, *sites[cluster.site], cluster.rides)
        for site_no, cluster in enumerate(clusters, 1)
    ]
    return create_local_df(rides.sparkSession, rows, SITE_SCHEMA)


def _fit_grid_kmeans(starts: DataFrame, max_sites: int) -> list[Point]:
    grid_cells = materialize(
        starts.groupBy(*cell_columns("start", "square", GRID_CELLS_PER_DEGREE)).agg(
            F.array(F.avg("start_lat"), F.avg("start_lng")).alias("centre"),
            F.count("*").cast("double").alias("weight"),
        )
    )
    first_cells = grid_cells.take(max_sites + 1)
    if max_sites == 1 or len(first_cells) <= max_sites:
        return sorted(tuple(cell.centre) for cell in first_cells[:max_sites])
    kmeans = KMeans(k=max_sites, weightCol="weight", seed=0, maxIter=12)
    model = kmeans.fit(
        grid_cells.withColumn("features", array_to_vector(F.col("centre")))
    )
    return sorted({(float(lat), float(lng)) for lat, lng in model.clusterCenters()})


def _compute_cluster_stats(starts: DataFrame, sites: list[Point]) -> list[Row]:
    """Return the count, mean offset and sum of squared distances of each site's nearest starts."""
    if not sites:
        return []
    lat, lng = F.col("start_lat"), F.col("start_lng")
    offsets = [(lat - site_lat, lng - site_lng) for site_lat, site_lng in sites]
    squared_distances = F.array(
        *(d_lat * d_lat + d_lng * d_lng for d_lat, d_lng in offsets)
    )
    site_lats, site_lngs = (F.lit(list(coords)) for coords in zip(*sites, strict=True))
    clusters = (
        starts.withColumn("costs", squared_distances)
        .withColumn("cost", F.array_min("costs"))
        .withColumn("site", (F.array_position("costs", F.col("cost")) - 1).cast("int"))
        .groupBy("site")
        .agg(
            F.count("*").alias("rides"),
            F.avg(lat - F.get(site_lats, "site")).alias("north"),
            F.avg(lng - F.get(site_lngs, "site")).alias("east"),
            F.sum("cost").alias("cost"),
        )
    )
    return sorted(clusters.collect())


def _has_converged(clusters: list[Row]) -> bool:
    cost_reduction = sum(
        cluster.rides * (cluster.north**2 + cluster.east**2) for cluster in clusters
    )
    total_cost = sum(
        cluster.cost + cluster.rides * _NEGLIGIBLE_COST for cluster in clusters
    )
    return cost_reduction <= CONVERGENCE_TOLERANCE * total_cost


def _compute_centroid(site: Point, cluster: Row) -> Point:
    return site[0] + cluster.north, site[1] + cluster.east
