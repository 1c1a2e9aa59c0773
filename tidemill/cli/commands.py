"""Registry mapping CLI commands to their jobs, inputs and options."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemill.cli import options as o
from tidemill.cli.inputs import (
    BrokerInput,
    DirectoryInput,
    StreamInput,
    Kafka,
    SocketInput,
)
from tidemill.operators.logs import multiline_blocks
from tidemill.operators.regression import MODEL_VERSION_SCHEMA
from tidemill.plans.brokers import deliveries, inputs, previews, quality
from tidemill.plans.clustering import offline, online, profiles
from tidemill.plans.elevators import audit, histories, indexing
from tidemill.plans.elevators import monitors as lifts
from tidemill.plans.logs import archive
from tidemill.plans.logs import ingest as logs
from tidemill.plans.logs import monitors as log_monitors
from tidemill.plans.regression import history, points, temperature
from tidemill.plans.sensors import devices, summaries
from tidemill.plans.sensors import ingest as sensors
from tidemill.plans.words import cumulative, estimates, minutes, per_batch, sliding
from tidemill.sources import layouts
from tidemill.streaming.job import StreamJob


class StreamingCommand(NamedTuple):
    job: type[StreamJob]
    inputs: Sequence[StreamInput]
    options: Sequence[o.Option] = ()


class BatchCommand(NamedTuple):
    """``job`` takes a table with schema ``layout``, plus a ``folder`` if it persists outputs."""

    job: Callable[..., DataFrame]
    layout: str
    options: Sequence[o.Option] = ()

    @property
    def keeps_outputs(self) -> bool:
        return "folder" in inspect.signature(self.job).parameters


LINES = SocketInput("socket_lines")
POINTS = SocketInput("regression_lines")
TEST_POINTS = SocketInput("cluster_test_lines")
LOGS = DirectoryInput("app_log_lines")
VECTORS = DirectoryInput("cluster_train_lines")
TOPICS = Kafka("topic_messages")
SENSORS = Kafka("sensor_messages")
EVENTS = Kafka("elevator_events")
DELIVERIES = BrokerInput("broker_deliveries")
MQTT = BrokerInput("broker_deliveries", ("mqtt",))
AMQP = BrokerInput("broker_deliveries", ("amqp",))
# Jobs that read several topic types use a separate flag for each type.
SENSOR_TOPICS = Kafka("sensor_messages", "--sensor-topics")
EVENT_TOPICS = Kafka("elevator_events", "--event-topics")
BINARY_INPUTS = [TOPICS, SENSOR_TOPICS, DELIVERIES, EVENT_TOPICS]
PARSED_INPUTS = [LOGS, SENSOR_TOPICS, EVENT_TOPICS, POINTS]

_SLIDING_WINDOW_OPTIONS = [o.windows, o.display]
_REGRESSION_OPTIONS = [o.point_dimensions, o.descent, o.legacy]
_CLUSTERING_OPTIONS = [o.starting_centers, o.decay, o.legacy, o.display]

COMMANDS: dict[str, StreamingCommand | BatchCommand] = {
    "sql-word-count": StreamingCommand(
        per_batch.SqlPerBatch, [LINES], [o.statement, o.display]
    ),
    "batch-sql-report": StreamingCommand(
        per_batch.SqlReport, [LINES], [o.statement, o.display]
    ),
    "word-count-compaction": StreamingCommand(minutes.MinuteWordTotals, [LINES]),
    "line-value-counts": StreamingCommand(per_batch.LineCounts, [LINES], [o.display]),
    "topic-word-count": StreamingCommand(
        per_batch.TopicWordCounts, [TOPICS], [o.topics, o.display]
    ),
    "word-count-text-files": StreamingCommand(per_batch.WordCountFiles, [LINES]),
    "word-rows-to-database": StreamingCommand(
        per_batch.WordRows, [LINES], [o.database]
    ),
    "line-stream-union": StreamingCommand(per_batch.LineUnion, [LINES, TOPICS]),
    "stateful-word-count": StreamingCommand(
        cumulative.RunningWordCount, [LINES], [o.initial_counts, o.display]
    ),
    "word-totals": StreamingCommand(
        cumulative.CheckpointedWordTotals, [LINES], [o.initial_counts]
    ),
    "word-totals-upsert": StreamingCommand(
        cumulative.WordTotalsTable, [TOPICS], [o.initial_counts]
    ),
    "word-state-expiry": StreamingCommand(
        cumulative.ExpiringWordCounts, [LINES], [o.idle]
    ),
    "multi-source-word-count": StreamingCommand(
        cumulative.WordTotalsBySource, [LINES, TOPICS, DELIVERIES]
    ),
    "document-word-backfill": BatchCommand(
        cumulative.backfill_word_totals, layouts.DOCUMENT_SCHEMA
    ),
    "sliding-word-counts": StreamingCommand(
        sliding.SlidingWordCounts, [LINES], _SLIDING_WINDOW_OPTIONS
    ),
    "sliding-top-words": StreamingCommand(
        sliding.TrendingWords, [TOPICS], _SLIDING_WINDOW_OPTIONS
    ),
    "window-line-concat": StreamingCommand(
        sliding.SenderTranscripts, [LINES], _SLIDING_WINDOW_OPTIONS
    ),
    "approx-distinct-words": StreamingCommand(
        estimates.VocabularySize, [LINES], _SLIDING_WINDOW_OPTIONS
    ),
    "approx-frequent-words": StreamingCommand(
        estimates.FrequentWords, [LINES], [o.share]
    ),
    "approx-word-lookup": StreamingCommand(
        estimates.WordCountSketch, [TOPICS], [o.asked_words]
    ),
    "topic-message-preview": StreamingCommand(
        previews.TopicPreview, [TOPICS], [o.topics, o.display]
    ),
    "mqtt-topic-preview": StreamingCommand(
        previews.DeliveryPreview, [MQTT], [o.mqtt_route, o.display]
    ),
    "queue-preview": StreamingCommand(
        previews.DeliveryPreview, [AMQP], [o.amqp_route, o.display]
    ),
    "broker-redelivery-dedup": StreamingCommand(
        deliveries.RedeliveryFilter, [DELIVERIES]
    ),
    "mqtt-filter-routing": StreamingCommand(
        deliveries.SubscriptionRouter, [MQTT], [o.filters]
    ),
    "envelope-archive": StreamingCommand(inputs.EnvelopeArchive, BINARY_INPUTS),
    "source-throughput": StreamingCommand(
        inputs.ThroughputMonitor, [LINES, LOGS, *BINARY_INPUTS]
    ),
    "stream-reject-rates": StreamingCommand(quality.RejectRates, PARSED_INPUTS),
    "log-directory-index": StreamingCommand(
        logs.LogIndexer, [LOGS], [o.index, o.display]
    ),
    "log-quarantine": StreamingCommand(logs.LogQuarantine, [LOGS], [o.strict]),
    "log-file-ledger": StreamingCommand(logs.FileIngestAudit, [LOGS]),
    "log-level-windows": StreamingCommand(log_monitors.LevelWindows, [LOGS]),
    "log-source-running-errors": StreamingCommand(
        log_monitors.RunningErrorCounts, [LOGS]
    ),
    "log-index-report": BatchCommand(
        archive.rebuild_documents, layouts.FILE_LINE_SCHEMA
    ),
    "log-term-counts": BatchCommand(archive.count_terms, layouts.FILE_LINE_SCHEMA),
    "log-multiline-entries": BatchCommand(multiline_blocks, layouts.FILE_LINE_SCHEMA),
    "elevator-record-index": StreamingCommand(
        indexing.OverwritingIndexer, [EVENTS], [o.index, o.display]
    ),
    "elevator-lossless-stamp": StreamingCommand(
        indexing.LosslessIndexer, [EVENTS], [o.index, o.display]
    ),
    "elevator-index-audit": StreamingCommand(
        audit.AuditedIndexer, [EVENTS], [o.index, o.action, o.display]
    ),
    "elevator-travel-windows": StreamingCommand(
        histories.TravelWindows, [EVENTS], [o.reducer, o.windows]
    ),
    "elevator-fault-episodes": StreamingCommand(histories.FaultEpisodes, [EVENTS]),
    "elevator-index-fields": StreamingCommand(indexing.FieldCatalog, [EVENTS]),
    "elevator-overwrite-losses": StreamingCommand(indexing.OverwriteLosses, [EVENTS]),
    "elevator-event-counts": StreamingCommand(lifts.EventCounts, [EVENTS], [o.display]),
    "elevator-latest-state": StreamingCommand(lifts.LiftStates, [EVENTS]),
    "elevator-fault-windows": StreamingCommand(
        lifts.FaultWindows, [EVENTS], _SLIDING_WINDOW_OPTIONS
    ),
    "elevator-ingest-delay": StreamingCommand(lifts.IngestDelays, [EVENTS]),
    "sensor-status-index": StreamingCommand(
        sensors.SensorIndexer, [SENSORS], [o.index, o.display]
    ),
    "sensor-quarantine": StreamingCommand(
        sensors.SensorQuarantine, [SENSORS], [o.strict]
    ),
    "sensor-offset-ledger": StreamingCommand(sensors.OffsetAudit, [SENSORS]),
    "sensor-sliding-averages": StreamingCommand(
        summaries.SlidingAverages, [SENSORS], _SLIDING_WINDOW_OPTIONS
    ),
    "sensor-minute-rollup": StreamingCommand(summaries.MinuteRollup, [SENSORS]),
    "sensor-late-readings": StreamingCommand(
        summaries.LateReadings, [SENSORS], [o.lateness_limit]
    ),
    "sensor-latest-status": StreamingCommand(devices.DeviceStatus, [SENSORS]),
    "sensor-silence-gaps": StreamingCommand(
        devices.InactivityDetector, [SENSORS], [o.silence_threshold]
    ),
    "approx-active-devices": StreamingCommand(devices.ActiveDevices, [SENSORS]),
    "approx-sensor-quantiles": BatchCommand(
        summaries.measure_percentiles, layouts.MESSAGE_SCHEMA
    ),
    "socket-point-regression": StreamingCommand(
        points.PointPredictor,
        [POINTS],
        [*_REGRESSION_OPTIONS, o.predict_first, o.show_predictions, o.display],
    ),
    "regression-train": StreamingCommand(
        points.PointTrainer, [POINTS], _REGRESSION_OPTIONS
    ),
    "regression-drift-windows": BatchCommand(
        points.drift_windows, MODEL_VERSION_SCHEMA, [o.windows]
    ),
    "regression-step-sweep": StreamingCommand(
        points.StepSizeSweep, [POINTS], [o.step_sizes, o.point_dimensions]
    ),
    "regression-full-refit": BatchCommand(
        points.refit_linear_model, layouts.LINE_SCHEMA, [o.point_dimensions]
    ),
    "sensor-temperature-regression": StreamingCommand(
        temperature.TemperatureRegression, [SENSORS], [o.show_predictions, o.display]
    ),
    "sensor-regression-per-device": StreamingCommand(
        temperature.DeviceModels, [SENSORS]
    ),
    "sensor-cross-topic-scoring": StreamingCommand(
        temperature.CrossTopicScoring, [SENSORS], [o.training_topic]
    ),
    "sensor-residual-outliers": StreamingCommand(
        temperature.ResidualOutliers, [SENSORS]
    ),
    "sensor-regression-all-features": StreamingCommand(
        history.StandardisedRegression, [SENSORS], [o.history]
    ),
    "sensor-scaled-points": BatchCommand(
        history.standardise_points, layouts.MESSAGE_SCHEMA
    ),
    "sensor-temperature-backtest": BatchCommand(
        history.backtest_temperature, layouts.MESSAGE_SCHEMA
    ),
    "kmeans-train": StreamingCommand(
        online.ClusterTrainer, [VECTORS], _CLUSTERING_OPTIONS
    ),
    "kmeans-train-and-score": StreamingCommand(
        online.ClusterScorer, [VECTORS, TEST_POINTS], _CLUSTERING_OPTIONS
    ),
    "kmeans-farthest-points": StreamingCommand(
        online.FarthestPoints, [VECTORS, TEST_POINTS], _CLUSTERING_OPTIONS
    ),
    "kmeans-full-refit": BatchCommand(
        offline.refit_clusters, layouts.FILE_LINE_SCHEMA, [o.starting_centers]
    ),
    "kmeans-dying-cluster-split": BatchCommand(
        offline.revive_dying_cluster, layouts.FILE_LINE_SCHEMA, [o.starting_centers]
    ),
    "point-line-parse": BatchCommand(
        offline.store_parsed_points,
        layouts.FILE_LINE_SCHEMA,
        [o.vector_dimensions, o.legacy],
    ),
    "sensor-load-clusters": BatchCommand(
        profiles.learn_load_profiles, layouts.MESSAGE_SCHEMA
    ),
    "sensor-load-profiles": StreamingCommand(
        profiles.DeviceProfiles, [SENSORS], [o.load_profiles]
    ),
    "embedding-clusters": BatchCommand(
        offline.cluster_embeddings, layouts.EMBEDDING_SCHEMA, [o.embedding_clusters]
    ),
}
