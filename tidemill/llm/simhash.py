"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated, then bucketed by blocking keys, which guarantee that every pair
within the distance threshold shares a bucket. Candidates are verified by exact Hamming distance.
Within a bucket, each member gets an edge only to the first member it is connected to, so a cluster
of near duplicates produces fewer edges than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidemill.llm.components import connected_components
from tidemill.llm.frames import (
    document_digest,
    deduplicate_by_key,
    join_lookup,
    packed,
    materialize,
    unpack_rows,
)
from tidemill.llm.golay import MAX_DISTANCE, compute_blocking_keys
from tidemill.llm.texts import limit_python_batches, apply_row_udf, utf8
from tidemill.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_BUCKET_ROWS = 1024

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1024


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts are never
    truncated. Null and blank texts have fingerprint 0 and are matched like any others. Rows with
    duplicate ids are each grouped by their own text, and ``component_id`` is null only if all ids
    in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    members = materialize(_assign_components(fingerprinted, max_distance), "members")
    labeled = join_lookup(
        members.drop("first"),
        _get_component_representatives(members),
        "root",
        col("fingerprint"),
    )
    component_ids = labeled.select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    grouped = join_lookup(
        fingerprinted, materialize(component_ids, "names"), "fingerprint", col("serial")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def deduplicate_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each `group_near_duplicates` component."""
    representatives = _get_component_representatives(
        _assign_components(_fingerprint_documents(docs, shingle_words), max_distance)
    )
    packed_docs = packed(docs).withColumn("digest", document_digest(col("row")))
    retained_docs = packed_docs.join(
        representatives.select("first.digest").hint("merge"), "digest", "left_semi"
    )
    return unpack_rows(deduplicate_by_key(retained_docs, "digest"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. To handle skew, buckets larger than ``max_bucket_rows`` are
    split into blocks, and each pair of blocks gets its own partition key (``cell``), so no single
    task has to process an entire hot bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find all pairs only up to a distance of {MAX_DISTANCE}"
        )
    limit_python_batches(fingerprints.sparkSession)
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _generate_bucket_keys, "key bigint, fingerprint bigint"
    )
    block_counts = keyed.groupBy("key").agg(
        ceil(count("*") / max_bucket_rows).alias("blocks")
    )
    hot_buckets = materialize(block_counts.filter("blocks > 1"), "hot-buckets")

    num_blocks = coalesce("blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("fingerprint"), num_blocks)
    cell = when(
        num_blocks > 1,
        xxhash64("key", least(block, other_block), greatest(block, other_block)),
    )
    return (
        join_lookup(keyed, hot_buckets, "key", col("fingerprint"))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(cell.otherwise(col("key")).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "a bigint, b bigint",
        )
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    compute_fingerprint = partial(fingerprint, shingle_words=shingle_words)
    fingerprinted = docs.select(
        "doc_id",
        document_digest(struct("*")).alias("digest"),
        apply_row_udf(
            docs.sparkSession, compute_fingerprint, "bigint", utf8("text")
        ).alias("fingerprint"),
    )
    return materialize(
        fingerprinted.withColumn("serial", monotonically_increasing_id()),
        "fingerprints",
    )


def _assign_components(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's ``first`` document and the ``root`` of its component."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    # Key generation expands this small input about 100x, which scan partitioning cannot anticipate.
    repartitioned = distinct.repartition(
        get_shuffle_partitions(fingerprinted.sparkSession), "fingerprint"
    )
    roots = connected_components(
        find_near_duplicate_edges(repartitioned, max_distance)
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left")
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _get_component_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first").alias("first"))


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINT_BATCH_SIZE).to_numpy()
            )
            yield pa.record_batch(
                list(compute_blocking_keys(fingerprints)), ["key", "fingerprint"]
            )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by cell, buffering the last cell until it is complete."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _build_spanning_forest(*buffer[:, :last_cell_start], max_distance)
        buffer = buffer[:, last_cell_start:]
    yield _build_spanning_forest(*buffer, max_distance)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to its component's root within the cell.

    Rows are compared at increasing offsets (1, 2, ...), vectorized across all cells.
    """
    indices = np.arange(len(cells))
    remaining_in_cell = np.searchsorted(cells, cells, side="right") - indices - 1
    bits = fingerprints.view(np.uint64)
    roots = indices.copy()
    left = indices
    for offset in range(1, remaining_in_cell.max(initial=0) + 1):
        left = left[remaining_in_cell[left] >= offset]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_roots(roots, matches, matches + offset)
    has_parent = roots != indices
    return pa.record_batch(
        [fingerprints[has_parent], fingerprints[roots[has_parent]]], ["a", "b"]
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of row pairs. Paths are fully compressed on input and output."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
