"""Trip demand and duration aggregated by location: airports, zones, routes and grid cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtime.city import AIRPORTS, CITY_BBOX
from curbtime.functions import durations, geo, temporal
from curbtime.functions.aggregates import percent
from curbtime.functions.draws import DEFAULT_SEED
from curbtime.operators.patterns import with_hour_and_weekday
from curbtime.operators.quantiles import grouped_summary
from curbtime.operators.sampling import uniform_sample
from curbtime.operators.zones import Zones
from curbtime.schema import COORDINATES, DURATION, PICKUP_TIME, TRIP_ENDS

# Maps each leg to the trip endpoint located at the airport.
AIRPORT_LEGS = {"from": "pickup", "to": "dropoff"}


def airport_profile(trips: DataFrame) -> DataFrame:
    """Summarize trip count and duration by airport, leg (``from`` or ``to``) and pickup hour."""
    legs = [
        F.struct(
            F.lit(airport.name.upper()).alias("airport"),
            F.lit(leg).alias("leg"),
            (
                geo.distance_to_landmark_km(geo.trip_end(end), airport)
                < airport.radius_km
            ).alias("applies"),
        )
        for airport in AIRPORTS
        for leg, end in AIRPORT_LEGS.items()
    ]
    trip_legs = trips.select(
        F.inline(F.array(*legs)), F.hour(PICKUP_TIME).alias("hour"), DURATION
    )
    keys = ["airport", "leg", "hour"]
    return grouped_summary(trip_legs.where("applies"), keys, DURATION).select(
        *keys,
        F.col("row_count").alias("trips"),
        *(F.col(stat).alias(f"{stat}_duration") for stat in ("mean", "std", "median")),
    )


def density_grid(trips: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return the trip count and the mean and exact median minutes per endpoint and grid cell."""
    cells = [
        F.struct(
            F.lit(end).alias("trip_end"),
            F.floor(geo.trip_end(end).lat * cells_per_degree)
            .cast("int")
            .alias("cell_lat"),
            F.floor(geo.trip_end(end).lon * cells_per_degree)
            .cast("int")
            .alias("cell_lon"),
        )
        for end in TRIP_ENDS
    ]
    keys = ["trip_end", "cell_lat", "cell_lon"]
    points = trips.select(F.inline(F.array(*cells)), DURATION)
    return grouped_summary(points, keys, DURATION).select(
        *keys,
        F.col("row_count").alias("trips"),
        durations.to_minutes(F.col("mean")).alias("mean_minutes"),
        durations.to_minutes(F.col("median")).alias("median_minutes"),
    )


def sample_map_points(
    trips: DataFrame, size: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample trips in the city bounding box, with coordinates and duration in minutes."""
    points = trips.where(geo.trip_within_bbox(CITY_BBOX)).select(
        "id",
        *COORDINATES,
        durations.to_minutes(F.col(DURATION)).alias("trip_duration_min"),
    )
    return uniform_sample(points, size, seed)


def demand_peaks(trips: DataFrame, zones: Zones, top_n: int = 3) -> DataFrame:
    """Return the busiest hours of the week per pickup zone, breaking ties by earliest hour."""
    hourly_demand = (
        with_hour_and_weekday(zones.assign(trips, ["pickup"]))
        .groupBy("pickup_cluster", "day_of_week", "hour")
        .agg(F.count("*").alias("trips"), F.avg(DURATION).alias("mean_duration"))
    )
    # After aggregation, each window partition has at most 168 rows regardless of trip volume.
    zone_window = Window.partitionBy("pickup_cluster")
    return hourly_demand.select(
        "pickup_cluster",
        F.row_number()
        .over(zone_window.orderBy(F.desc("trips"), "day_of_week", "hour"))
        .alias("peak_rank"),
        "day_of_week",
        "hour",
        "trips",
        percent(F.col("trips"), F.sum("trips").over(zone_window)).alias("share_pct"),
        "mean_duration",
    ).where(F.col("peak_rank") <= top_n)


def route_percentiles(trips: DataFrame, zones: Zones, accuracy: int = 500) -> DataFrame:
    """Estimate p50 and p90 seconds per route and time of day (rank error <= 1 / ``accuracy``)."""
    percentiles = F.percentile_approx(
        F.col(DURATION).cast("double"), [0.5, 0.9], accuracy
    )
    time_of_day = temporal.time_of_day(F.col(PICKUP_TIME)).alias("time_of_day")
    return (
        zones.assign(trips)
        .groupBy("pickup_cluster", "dropoff_cluster", time_of_day)
        .agg(
            F.count("*").alias("trips"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p90_seconds"),
        )
    )
