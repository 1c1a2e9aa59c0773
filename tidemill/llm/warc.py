"""Write web pages to ``.warc.gz`` archives and read archives in parallel by byte range.

Tasks open the files through PyArrow, so they may be on a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    explode,
    lit,
    lpad,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemill.llm.frames import join_lookup, materialize
from tidemill.llm.texts import limit_python_batches, utf8
from tidemill.llm.warc_format import Archive, GzipMember, encode_gzip_record
from tidemill.session import cores
from tidemill.storage import Location

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"
RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_PAGE_ID_HEADER = "X-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
# The base-32 alphabets of Spark's conv() and RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LEAST_RANGE_BYTES = 1 << 20
_MOST_RANGE_BYTES = 128 << 20
_BATCH_BYTES = 2 << 20


def write_archives(
    pages_df: DataFrame,
    output_dir: Location,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row to a new directory, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response and the others as revisit records. Rows tied for that ID are all
    responses, and null IDs rank lowest. Null HTML becomes an empty payload, a null URL is written
    as ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored, and empty input produces an empty directory.

    Tasks write to hidden files. Only the files from task attempts that Spark accepted are renamed
    to final part files.
    """
    if output_dir.exists():
        raise FileExistsError(output_dir.path)
    output_dir.make_folder()
    limit_python_batches(pages_df.sparkSession)
    uri = output_dir.uri
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, path = fs.FileSystem.from_uri(uri)
        temp_name = f"_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            f"{path}/{temp_name}", buffer_size=_BATCH_BYTES
        ) as file:
            for batch in itertools.chain([first_batch], batches):
                file.writelines(
                    _build_record(timestamp, **page) for page in batch.to_pylist()
                )
        yield pa.record_batch({"attempt": [temp_name]})

    attempts_df = _with_record_ids(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, "attempt string"
    )
    for part_index, (temp_name,) in enumerate(attempts_df.collect()):
        (output_dir / temp_name).move_to(output_dir / f"part-{part_index:06}.warc.gz")


def read_archives(input_dir: Location, range_bytes: int | None = None) -> DataFrame:
    """Recursively read a directory's ``.warc.gz`` files into a DataFrame with `RECORDS_SCHEMA`.

    Files are split into byte ranges, by default a few per core and at most 128 MiB each. A task
    scans its range for the gzip magic bytes, validates each candidate by decoding it, and reads
    every record that starts in the range, even if it ends beyond it. Corrupt byte ranges are
    returned as rows with record type `DAMAGED`.
    """
    reader = input_dir.spark.read.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files_df = (
        reader.format("binaryFile")
        .load(input_dir.path)
        .select("_metadata.file_path", "length")
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    target_bytes = math.ceil(total_bytes / (4 * cores(input_dir.spark)))
    range_bytes = range_bytes or min(
        max(target_bytes, _LEAST_RANGE_BYTES), _MOST_RANGE_BYTES
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges_df = files_df.where("length > 0").select(
        "file_path", explode(start_offsets).alias("start")
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*batch.to_pydict().values()):
                file_system, path = fs.FileSystem.from_uri(uri)
                with file_system.open_input_file(path) as file:
                    members = Archive(file).members_starting_in(
                        start, start + range_bytes
                    )
                    yield from _to_record_batches(uri, members)

    num_partitions = max(
        1, math.ceil(total_bytes / max(range_bytes, _LEAST_RANGE_BYTES))
    )
    return ranges_df.repartition(num_partitions).mapInArrow(
        scan_ranges, from_arrow_schema(RECORDS_SCHEMA)
    )


def index_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per archived page.

    The size and base32 SHA-1 digest are computed from the payload as read. Revisit records use the
    payload of the response they refer to, and get nulls if that response is missing.
    """
    fields = col("fields")
    is_response = col("record_type") == RESPONSE
    pages_df = records_df.where(col("record_type").isin(RESPONSE, REVISIT)).select(
        "record_type",
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("wanted"),
        struct(
            fields[_PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id"),
            octet_length("payload").cast("bigint").alias("bytes"),
            _base32_sha1(col("payload")).alias("digest"),
        ).alias("own"),
        monotonically_increasing_id().alias("serial"),
    )
    pages_df = materialize(pages_df, "archived-pages")
    responses_df = pages_df.where(is_response)
    revisits_df = pages_df.where(~is_response)
    originals_df = (
        responses_df.select(
            col("record_id").alias("wanted"), col("own").alias("original")
        )
        .join(revisits_df.select("wanted").distinct(), "wanted")
        .dropDuplicates(["wanted"])
    )
    resolved_df = join_lookup(
        revisits_df, materialize(originals_df, "originals"), "wanted", col("serial")
    )
    return resolved_df.unionByName(
        responses_df.withColumn("original", col("own"))
    ).select(
        "own.page_id",
        col("original.bytes").alias("payload_bytes"),
        col("original.digest").alias("payload_digest"),
        "record_type",
        when(~is_response, col("original.page_id")).alias("refers_to"),
    )


def _with_record_ids(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's binary record ID and, for revisits, the ID of the original response."""
    captures_df = pages_df.select("page_id", "url", utf8("html").alias("payload"))
    captures_df = captures_df.withColumn("content", unhex(sha2("payload", 256)))
    record_hash = unhex(sha2(to_json(struct("page_id", "url", "content")), 256))
    captures_df = captures_df.withColumn("identity", substring(record_hash, 1, 16))
    duplicates_df = (
        captures_df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "identity")).alias("winner"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    captures_df = join_lookup(
        captures_df, materialize(duplicates_df, "repeats"), "content", col("identity")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("winner.page_id"))
    return captures_df.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        "payload",
        _base32_sha1(col("payload")).alias("digest"),
        "identity",
        when(is_revisit, col("winner.identity")).alias("original"),
    )


def _build_record(
    timestamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    identity: bytes,
    original: bytes | None,
) -> bytes:
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_record_id(identity),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": original and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original and _format_record_id(original),
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return encode_gzip_record(
        fields, http_header.encode() + (b"" if original else payload)
    )


def _format_record_id(identity: bytes) -> str:
    return f"<{uuid.UUID(bytes=identity, version=5).urn}>"


def _to_record_batches(
    uri: str, members: Iterator[GzipMember]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for member in members:
        length = member.end - member.start
        record_type = member.fields.get("warc-type", DAMAGED)
        rows.append(
            (uri, member.start, length, record_type, member.fields, member.payload)
        )
        buffered_bytes += length + len(member.block)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), RECORDS_SCHEMA)


def _base32_sha1(payload: Column) -> Column:
    """Return the base32 SHA-1 digest, converting every 10 hex digits to 8 base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda x: lpad(conv(x, 16, 32), 8, "0")), ""
    )
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)
