"""Queries for zones, routes, airports and features fitted across trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtime.city import CITY_BBOX
from curbtime.functions import geo
from curbtime.operators import cleaning, places
from curbtime.operators.target_stats import TargetStats
from curbtime.operators.zones import Zones, fit_zones
from curbtime.plans.prepare import FeatureTable
from curbtime.schema import COORDINATES, DURATION, PICKUP_TIME
from curbtime.sources.outputs import OutputFolder
from curbtime.sources.storage import materialize_table
from curbtime.sources.tables import load

_TIME_LOCATION_DURATION_COLUMNS = (PICKUP_TIME, *COORDINATES, DURATION)


def _load_zones(spark: SparkSession, data_dir: str) -> Zones:
    return Zones.from_table(load(spark, data_dir, "zone_centers"))


def _with_hour_and_weekday_keys(trips: DataFrame) -> DataFrame:
    keys = {
        "pickup_hour": F.hour(PICKUP_TIME),
        "pickup_weekday": F.weekday(PICKUP_TIME),
    }
    return trips.withColumns(keys).drop(PICKUP_TIME)


def zones_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save 20 pickup and 20 dropoff zones, and report trip count and inertia per zone."""
    points = materialize_table(
        cleaning.valid(load(spark, data_dir, "trips"), COORDINATES).drop("id")
    )
    zones = fit_zones(points)
    OutputFolder.at(spark, output, "zones").table(
        "zone_centers.parquet", zones.to_table(spark)
    )
    cluster_no = (
        F.row_number().over(Window.partitionBy("trip_end").orderBy("zone_id")) - 1
    )
    return zones.fit_report(points).select(
        "trip_end",
        cluster_no.alias("cluster_no"),
        "latitude",
        "longitude",
        "trips",
        "inertia",
    )


def zones_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to the nearest saved pickup and dropoff zones."""
    trips = cleaning.deduplicate(load(spark, data_dir, "trips"), COORDINATES)
    return _load_zones(spark, data_dir).assign(trips).drop(*COORDINATES)


def engineer_features_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save zones and duration statistics, and build the 70-column table of valid trips."""
    folder = OutputFolder.at(spark, output, "features")
    valid_trips = materialize_table(cleaning.valid(load(spark, data_dir, "trips")))
    FeatureTable.fit(valid_trips).save(folder)
    return folder.table("features", FeatureTable.load(folder).transform(valid_trips))


def engineer_features_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the wide feature table for valid unlabelled trips using saved zones."""
    valid_trips = cleaning.valid(load(spark, data_dir, "unlabelled_trips"))
    features = FeatureTable(_load_zones(spark, data_dir)).transform(valid_trips)
    return OutputFolder.at(spark, output, "features").table("features", features)


def time_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip with duration statistics for its pickup hour and weekday."""
    valid_trips = cleaning.valid(
        load(spark, data_dir, "trips"), [PICKUP_TIME, DURATION]
    )
    keyed_trips = materialize_table(_with_hour_and_weekday_keys(valid_trips))
    return TargetStats.fit(keyed_trips).attach(keyed_trips.drop(DURATION))


def route_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip with duration statistics for its route between saved zones."""
    valid_trips = cleaning.valid(
        load(spark, data_dir, "trips"), [*COORDINATES, DURATION]
    )
    keyed_trips = materialize_table(
        _load_zones(spark, data_dir).assign(valid_trips).drop(*COORDINATES)
    )
    return TargetStats.fit(keyed_trips).attach(keyed_trips.drop(DURATION))


def target_stats_for_unlabelled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit duration statistics on valid trips, save them and join them to each unlabelled trip."""
    zones = _load_zones(spark, data_dir)
    folder = OutputFolder.at(spark, output, "statistics")

    def with_join_keys(trips: DataFrame) -> DataFrame:
        return _with_hour_and_weekday_keys(zones.assign(trips).drop(*COORDINATES))

    valid_trips = cleaning.valid(
        load(spark, data_dir, "trips"), _TIME_LOCATION_DURATION_COLUMNS
    )
    TargetStats.fit(materialize_table(with_join_keys(valid_trips).drop("id"))).save(
        folder
    )
    unlabelled = load(spark, data_dir, "unlabelled_trips")
    deduplicated = cleaning.deduplicate(unlabelled, [PICKUP_TIME, *COORDINATES])
    return (
        TargetStats.load(folder)
        .attach(with_join_keys(deduplicated))
        .drop("pickup_hour", "pickup_weekday")
    )


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and p90 duration in seconds by route and time of day."""
    clean_trips = cleaning.clean(
        load(spark, data_dir, "trips"), _TIME_LOCATION_DURATION_COLUMNS
    )
    return places.route_percentiles(clean_trips, _load_zones(spark, data_dir))


def zone_demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours of the week for each pickup zone."""
    input_columns = [PICKUP_TIME, "pickup_latitude", "pickup_longitude", DURATION]
    clean_trips = cleaning.clean(load(spark, data_dir, "trips"), input_columns)
    return places.demand_peaks(clean_trips, _load_zones(spark, data_dir))


def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trip counts and duration statistics by airport, direction and hour."""
    return places.airport_profile(
        cleaning.valid(load(spark, data_dir, "trips"), _TIME_LOCATION_DURATION_COLUMNS)
    )


def build_trip_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and dropoffs within the city into 0.001-degree grid cells."""
    city_trips = load(spark, data_dir, "trips").where(geo.trip_within_bbox(CITY_BBOX))
    return places.density_grid(
        cleaning.deduplicate(city_trips, [*COORDINATES, DURATION])
    )
