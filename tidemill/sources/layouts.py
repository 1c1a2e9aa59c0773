"""Schemas for all input sources.

Every stream includes ``received_at``, the time at which a row reached its receiver. Batches and
windows are based on it, so replaying a recording gives the same results as the live stream.
"""

# Lines from a socket.
LINE_SCHEMA = "line_id bigint, received_at timestamp, sender string, line string"

# Lines from files that land in a directory.
FILE_LINE_SCHEMA = "file_id bigint, line_no bigint, received_at timestamp, line string"

# Messages from the partitioned topics of a log-based broker such as Kafka.
MESSAGE_SCHEMA = (
    "msg_offset bigint, topic string, shard_no int, received_at timestamp, "
    "msg_key string, payload binary"
)
MESSAGE_KEY = ("topic", "shard_no", "msg_offset")
MESSAGE_KEY_COLUMNS = "topic string, shard_no int, msg_offset bigint"

# Deliveries from MQTT topics and AMQP queues.
DELIVERY_SCHEMA = (
    "delivery_id bigint, received_at timestamp, transport string, route string, "
    "message_id bigint, redelivered boolean, payload binary"
)

# Binary events pushed by collector agents.
EVENT_SCHEMA = "record_id bigint, received_at timestamp, agent string, payload binary"

# Stored tables.
WORD_TOTAL_SCHEMA = "word string, total bigint"
CENTER_SCHEMA = "center_id bigint, center_set string, center array<double>"
DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
