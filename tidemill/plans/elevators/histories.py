"""Travel metrics and fault episodes derived from each elevator's ordered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tidemill.functions.evaluation import evaluate_once
from tidemill.functions.json_values import integer_field, string_field
from tidemill.operators.folding import Reducer
from tidemill.operators.frames import cached
from tidemill.operators.records import JSON_SETTINGS
from tidemill.operators.windows import SlidingWindows
from tidemill.plans.elevators.indexing import BATCH_SECONDS
from tidemill.plans.elevators.monitors import parse_lift_records
from tidemill.plans.words.custom import WindowReduce
from tidemill.sinks.tables import EpochTable, SnapshotTable
from tidemill.sources.recordings import recording
from tidemill.storage import Location, scratch_folder
from tidemill.streaming.batched import BatchedJob, Batches
from tidemill.streaming.replay import replay

TRIP_SCHEMA = (
    "n bigint, first_floor bigint, last_floor bigint, floors_up bigint, floors_down bigint, "
    "door_openings bigint, first_door string, last_door string"
)
EPISODE_SCHEMA = (
    "record_id bigint, lift_id string, started_at timestamp, fault string, n bigint, "
    "cleared_at timestamp"
)


def make_trip_reducer() -> Reducer:
    """Return a reducer that merges two `TRIP_SCHEMA` structs and the transition between them."""

    def merge_trips(earlier, later) -> dict:
        floor_delta = later["first_floor"] - earlier["last_floor"]
        door_opened = (earlier["last_door"], later["first_door"]) == ("closed", "open")
        return {
            "n": earlier["n"] + later["n"],
            "first_floor": earlier["first_floor"],
            "last_floor": later["last_floor"],
            "floors_up": earlier["floors_up"]
            + max(floor_delta, 0)
            + later["floors_up"],
            "floors_down": earlier["floors_down"]
            + max(-floor_delta, 0)
            + later["floors_down"],
            "door_openings": earlier["door_openings"]
            + door_opened
            + later["door_openings"],
            "first_door": earlier["first_door"],
            "last_door": later["last_door"],
        }

    return merge_trips


class TravelWindows(WindowReduce):
    """Reduces each elevator's records per sliding window, in arrival order.

    Each record with an integer floor is mapped to a `TRIP_SCHEMA` struct. The default reducer sums
    the floors traveled and the door openings.
    """

    required_settings = JSON_SETTINGS

    def __init__(
        self,
        folder: Location,
        reducer: Reducer | None = None,
        windows: SlidingWindows | None = None,
    ) -> None:
        reducer = reducer or make_trip_reducer()
        schema = f"lift_id string, trip struct<{TRIP_SCHEMA}>"
        super().__init__(
            folder, reducer, "trip", ["lift_id"], windows, schema, ["record_id"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        record, zero = col("record"), lit(0)
        trip = struct(lit(1), "floor", "floor", zero, zero, zero, "door", "door")
        return (
            parse_lift_records(events)
            .withColumn(
                "floor", evaluate_once(integer_field(record, "floor").try_cast("int"))
            )
            .filter(isnotnull("floor"))
            .withColumn("door", string_field(record, "door"))
            .select(
                "received_at",
                "record_id",
                "lift_id",
                trip.cast(self.value_type).alias("trip"),
            )
        )

    def result(self) -> DataFrame:
        trips = super().result().select("window_start", "lift_id", "trip.*")
        return trips.drop("first_door", "last_door")


def elevator_travel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report floors traveled and door openings per elevator over 30-second sliding windows."""
    job = TravelWindows(
        scratch_folder(spark, "elevator_travel_windows"), make_trip_reducer()
    )
    return replay(job, recording(spark, data_dir, "elevator_events"))


class FaultEpisodes(BatchedJob):
    """Sessionizes each elevator's consecutive fault records and reports when each episode cleared.

    Only open episodes are kept as state. Runs are computed within each batch first, so only the
    two at the batch boundaries need to be merged with that elevator's runs from other batches.
    """

    batch_seconds = BATCH_SECONDS
    required_settings = JSON_SETTINGS

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.open = SnapshotTable(folder / "open", EPISODE_SCHEMA)
        self.cleared = EpochTable(folder / "cleared", EPISODE_SCHEMA)

    def transform(self, events: DataFrame) -> DataFrame:
        fault = string_field(col("record"), "fault").alias("fault")
        return parse_lift_records(events).select(
            "received_at", "record_id", "lift_id", fault
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        has_fault = isnotnull("fault")
        ts = col("received_at")
        segments = df.withColumns(
            {
                "started_at": ts,
                "n": has_fault.cast("bigint"),
                "cleared_at": when(~has_fault, ts),
            }
        )
        return _runs(segments, "lift_id", "batch_start").filter("n > 0 OR run = 0")

    def handle(self, batches: Batches) -> None:
        runs = batches.rows.drop("batch_start")
        epoch = batches.epoch
        is_open = isnull("cleared_at")
        is_boundary = is_open | (col("run") == 0)
        open_episodes = self.open.read(before=epoch)
        boundary_runs = runs.filter(is_boundary).unionByName(
            open_episodes, allowMissingColumns=True
        )
        with cached(_runs(boundary_runs, "lift_id").filter("n > 0")) as merged_runs:
            cleared_episodes = merged_runs.filter(~is_open).unionByName(
                runs.filter(~is_boundary)
            )
            self.together(
                lambda: self.cleared.write(cleared_episodes, epoch),
                lambda: self.open.write(merged_runs.filter(is_open), epoch),
            )

    def result(self) -> DataFrame:
        return self.cleared.read().unionByName(self.open.read())


def elevator_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each elevator outage with its start time and, if cleared, its end time."""
    job = FaultEpisodes(scratch_folder(spark, "elevator_fault_episodes"))
    return replay(job, recording(spark, data_dir, "elevator_events"))


def _runs(segments: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge consecutive `EPISODE_SCHEMA` segments into runs. Each cleared segment ends a run."""
    window_spec = Window.partitionBy(*partition_cols).orderBy("started_at", "record_id")
    run_id = count("cleared_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = segments.withColumn("run", run_id).groupBy(*partition_cols, "run")
    return runs.agg(
        F.min(struct("started_at", "record_id", "fault")).alias("first"),
        F.sum("n").alias("n"),
        F.max("cleared_at").alias("cleared_at"),
    ).select(*partition_cols, "run", "first.*", "n", "cleared_at")
