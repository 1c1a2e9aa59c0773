"""Map each query that can be expressed in SQL to its reference SQL."""

from tidemill.plans.brokers import deliveries, inputs, previews
from tidemill.plans.brokers import sql as brokers_sql
from tidemill.plans.clustering import offline
from tidemill.plans.clustering import sql as clustering_sql
from tidemill.plans.elevators import audit, histories, indexing
from tidemill.plans.elevators import monitors as lift_monitors
from tidemill.plans.elevators import sql as elevators_sql
from tidemill.plans.logs import archive
from tidemill.plans.logs import ingest as log_ingest
from tidemill.plans.logs import monitors as log_monitors
from tidemill.plans.logs import sql as logs_sql
from tidemill.plans.regression import history
from tidemill.plans.regression import sql as regression_sql
from tidemill.plans.sensors import devices, summaries
from tidemill.plans.sensors import ingest as sensor_ingest
from tidemill.plans.sensors import sql as sensors_sql
from tidemill.plans.words import cumulative, minutes, per_batch, sliding
from tidemill.plans.words import sql as words_sql

EXPECTED_SQL = {
    per_batch.batch_sql_report: words_sql.WORD_SHARES_AND_BATCH_TOTALS,
    minutes.word_count_compaction: words_sql.WORD_TOTALS_PER_MINUTE,
    per_batch.sql_word_count: words_sql.WORD_COUNTS_PER_BATCH,
    per_batch.line_value_counts: words_sql.LINE_COUNTS_PER_BATCH,
    per_batch.topic_word_count: words_sql.TOPIC_WORD_COUNTS,
    per_batch.word_count_text_files: words_sql.WORD_COUNT_LINES,
    per_batch.word_rows_to_database: words_sql.WORD_ROWS,
    per_batch.line_stream_union: words_sql.UNIONED_LINES,
    cumulative.stateful_word_count: words_sql.RUNNING_WORD_COUNTS,
    cumulative.word_totals_restart: words_sql.WORD_TOTALS,
    cumulative.word_totals_upsert: words_sql.UPSERTED_WORD_TOTALS,
    cumulative.word_state_expiry: words_sql.WORD_SESSIONS,
    cumulative.multi_source_word_count: words_sql.WORD_TOTALS_BY_SOURCE,
    cumulative.document_word_backfill: words_sql.DOCUMENT_WORD_TOTALS,
    sliding.sliding_word_counts: words_sql.WORD_COUNTS_PER_WINDOW,
    sliding.sliding_top_words: words_sql.TOP_WORDS_PER_WINDOW,
    sliding.window_line_concat: words_sql.CONCATENATED_LINES_PER_WINDOW,
    previews.topic_message_preview: brokers_sql.FIRST_TOPIC_MESSAGES,
    previews.mqtt_topic_preview: brokers_sql.FIRST_STATUS_DELIVERIES,
    previews.stat_queue_preview: brokers_sql.FIRST_STAT_DELIVERIES,
    deliveries.broker_redelivery_dedup: brokers_sql.DEDUPLICATED_DELIVERIES,
    deliveries.mqtt_filter_routing: brokers_sql.SUBSCRIPTION_TRAFFIC,
    inputs.envelope_archive: brokers_sql.ENVELOPES,
    inputs.source_throughput: brokers_sql.THROUGHPUT_PER_MINUTE,
    log_ingest.log_directory_index: logs_sql.LOG_DOCUMENTS,
    log_ingest.log_quarantine: logs_sql.REJECTED_LOG_LINES,
    log_ingest.log_file_ledger: logs_sql.LINES_PER_FILE,
    log_monitors.log_level_windows: logs_sql.LEVELS_PER_WINDOW,
    log_monitors.log_source_running_errors: logs_sql.RUNNING_ERRORS_PER_SOURCE,
    archive.log_index_report: logs_sql.ENTRIES_PER_DAY,
    archive.log_term_counts: logs_sql.TERMS_PER_LEVEL,
    archive.log_multiline_entries: logs_sql.MULTILINE_BLOCKS,
    indexing.elevator_record_index: elevators_sql.OVERWRITTEN_RECORDS,
    audit.elevator_index_audit: elevators_sql.DOCUMENTS_PER_TIME_AND_LIFT,
    histories.elevator_travel_windows: elevators_sql.TRAVEL_PER_WINDOW,
    histories.elevator_fault_episodes: elevators_sql.FAULT_EPISODES,
    indexing.elevator_index_fields: elevators_sql.FIELD_KINDS,
    indexing.elevator_overwrite_losses: elevators_sql.FIELDS_LOST_BY_OVERWRITING,
    lift_monitors.elevator_event_counts: elevators_sql.EVENTS_PER_BATCH,
    lift_monitors.elevator_latest_state: elevators_sql.LATEST_LIFT_STATES,
    lift_monitors.elevator_fault_windows: elevators_sql.FAULTS_PER_WINDOW,
    lift_monitors.elevator_ingest_delay: elevators_sql.DELAYS_PER_AGENT,
    sensor_ingest.sensor_status_index: sensors_sql.READING_DOCUMENTS,
    sensor_ingest.sensor_quarantine: sensors_sql.REJECTED_SENSOR_MESSAGES,
    sensor_ingest.sensor_offset_ledger: sensors_sql.OFFSET_RANGES,
    summaries.sensor_sliding_averages: sensors_sql.AVERAGES_PER_WINDOW,
    summaries.sensor_minute_rollup: sensors_sql.DEVICE_MINUTES,
    summaries.sensor_late_readings: sensors_sql.LATENESS_PER_MINUTE,
    devices.sensor_latest_status: sensors_sql.NEWEST_READINGS,
    devices.sensor_silence_gaps: sensors_sql.DEVICE_SILENCES,
    history.sensor_scaled_points: regression_sql.STANDARDISED_POINTS,
    offline.point_line_parse: clustering_sql.PARSED_POINTS,
}
