"""Learn sensor board load profiles from historical data and apply them to the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from tidemill.functions.vectors import vector_to_columns
from tidemill.operators import kmeans
from tidemill.operators.centers import ClusterModel
from tidemill.operators.frames import cached, sums
from tidemill.operators.messages import deduplicate_messages
from tidemill.operators.sensors import (
    LOAD_MEASURES,
    parse_device_readings,
    parse_valid_readings,
)
from tidemill.plans.clustering.offline import store_centers
from tidemill.plans.clustering.online import MAIN_MODEL
from tidemill.sources.layouts import CENTER_SCHEMA, MESSAGE_KEY
from tidemill.sources.recordings import Recording, recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.job import UpsertJob
from tidemill.streaming.replay import replay

# Initial centers as (CPU, memory, disk) usage percentages: idle, steady, busy and high disk usage.
LOAD_PROFILES = ((10, 20, 20), (40, 60, 40), (80, 80, 60), (20, 40, 80))


def learn_load_profiles(
    messages: DataFrame, folder: Location, iterations: int = 10
) -> DataFrame:
    """Cluster readings by load and store the centers, numbered by ascending load."""
    readings = deduplicate_messages(
        parse_valid_readings(messages).select(*MESSAGE_KEY, *LOAD_MEASURES)
    )
    with cached(
        readings.select(array(*LOAD_MEASURES).alias("features"))
    ) as features_df:
        fit_model, _ = kmeans.refit_centers(
            features_df, ClusterModel.at(LOAD_PROFILES), iterations
        )
        # Ties go to the lowest center ID, so recompute the statistics after renumbering.
        model = ClusterModel.at(sorted(fit_model.centers.tolist()))
        (stats,) = kmeans.tally(features_df, [model])
    centers = store_centers(model, stats, folder).filter(lit(bool(stats.counts.any())))
    cluster = col("center_id").cast("int").alias("cluster")
    return centers.select(
        cluster, *vector_to_columns("center", *LOAD_MEASURES), "n", "cost"
    )


def sensor_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's four typical load profiles."""
    messages = recording(spark, data_dir, "sensor_messages").table()
    return learn_load_profiles(messages, scratch_folder(spark, "sensor_load_clusters"))


class DeviceProfiles(UpsertJob):
    """Assigns readings to stored load profiles and counts them per device and profile."""

    needs_time_order = True
    schema = "device string, cluster int, n bigint, last_seen timestamp"
    keys = ("device", "cluster")

    def __init__(self, folder: Location, profiles: ClusterModel) -> None:
        super().__init__(folder)
        self.profiles = profiles

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_device_readings(messages).select(
            *MESSAGE_KEY, "device", "received_at", *LOAD_MEASURES
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        features_df = deduplicate_messages(df).select(
            "device", "received_at", array(*LOAD_MEASURES).alias("features")
        )
        return (
            kmeans.assign(features_df, self.profiles)
            .groupBy("device", col("center_id").cast("int").alias("cluster"))
            .agg(count("*").alias("n"), F.max("received_at").alias("last_seen"))
        )

    def reducers(self) -> list[Column]:
        return [*sums("n"), F.max("last_seen").alias("last_seen")]

    def result(self) -> DataFrame:
        share = col("n") / F.sum("n").over(Window.partitionBy("device"))
        return self.table.read().withColumn("share", share)


def sensor_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the fleet's load profiles, then assign each device's readings to them."""
    messages = recording(spark, data_dir, "sensor_messages")
    folder = scratch_folder(spark, "sensor_load_profiles")
    learn_load_profiles(messages.table(), folder)
    centers = Recording(folder / "centers", CENTER_SCHEMA).table()
    return replay(
        DeviceProfiles(
            folder, kmeans.load_center_set(centers, MAIN_MODEL, len(LOAD_MEASURES))
        ),
        messages,
    )
