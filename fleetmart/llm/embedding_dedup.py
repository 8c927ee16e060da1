"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

The hash family is from Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal
LSH for angular distance" (NeurIPS 2015). Each vector is rotated by three rounds of random sign
flips and fast Hadamard transforms, then hashed to the nearest signed axis among the first 64. Four
such hashes form its bucket key in one table. The closest neighboring buckets are also probed, which
reduces the number of tables needed. Candidates that share a bucket are verified by exact cosine
similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from fleetmart.llm.arrays import combine, ragged_indices
from fleetmart.llm.frames import attach, digest, stored
from fleetmart.llm.links import SimilarityMeasure, cluster_candidates, assign_node_ids
from fleetmart.operators.joins import lookup

AXES = 64
HASHES_PER_TABLE = 4
EXTRA_PROBES = 3

_MAX_BATCH_VALUES = 2**15
_TRIAL_PAIRS = 4000


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.9999,
    within: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs with a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision, between vectors of the same dimension. If ``within``
    is set, only rows with the same value in that column are compared. Each link is found with
    probability at least ``recall``, and identical vectors are always linked. Returns all rows, with
    these columns added or replaced: ``n_links``, the number of other rows linked to the row, and
    ``class_id``, the smallest id in its connected component.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are rows where ``within`` is null. Duplicate rows count as ordinary copies. Rows with a
    null id are clustered but never supply the ``class_id``.
    """
    tables = estimate_num_tables(threshold, recall)
    vec_id = col(id_col).cast("long")
    vector = col(vector_col)
    scope = col(within).cast("string") if within else lit("")
    is_valid = scope.isNotNull() & _is_finite_nonzero(vector)
    nodes = assign_node_ids(
        vectors.filter(is_valid)
        .groupBy(
            digest(scope, vector).alias("digest"),
            concat_ws(":", size(vector), scope).alias("scope"),
            vector.alias("vector"),
        )
        .agg(count("*").alias("copies"), F.min(vec_id).alias("first_id"))
        .withColumn("bytes", 8 * size("vector").cast("long"))
    )

    probes = stored(
        nodes.select("node", "vector", xxhash64("scope").alias("scope")).mapInArrow(
            partial(_generate_probes, tables=tables),
            "group long, node long, at_home boolean",
        )
    )
    collisions = (
        probes.groupBy("group")
        .agg(
            F.min("node").alias("leader"),
            ((count("*") > 1) & F.max("at_home")).alias("met"),
        )
        .filter("met")
    )
    groups = stored(
        lookup(probes, collisions, ["group"], "inner").select("group", "node", "leader")
    )
    payloads = nodes.select("node", "copies", "scope", "vector")
    measure = SimilarityMeasure(
        _cosine_similarities, threshold, halfway=math.sqrt((1 + threshold) / 2)
    )
    clusters = cluster_candidates(nodes, groups, payloads, measure)
    return attach(
        vectors, clusters, {"digest": when(is_valid, digest(scope, vector))}
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "class_id": coalesce("class_id", vec_id),
        }
    )


def estimate_num_tables(threshold: float, recall: float) -> int:
    """Estimate the number of LSH tables needed for ``recall`` by simulating pairs at the threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    first, orthogonal = np.random.default_rng(0).standard_normal(
        (2, _TRIAL_PAIRS, AXES)
    )
    first = _l2_normalize(first)
    orthogonal = _l2_normalize(
        orthogonal - first * (first * orthogonal).sum(axis=1, keepdims=True)
    )
    second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
    left = _compute_lsh_buckets(first, table=0)
    right = _compute_lsh_buckets(second, table=0)
    n_collisions = np.count_nonzero(
        ((left[:1] == right) | (left == right[:1])).any(axis=0)
    )
    min_collision_prob = (n_collisions - 3 * math.sqrt(n_collisions)) / _TRIAL_PAIRS
    if min_collision_prob <= 0:
        raise ValueError("the threshold is too low for these hashes")
    return math.ceil(math.log(1 - recall) / math.log(1 - min_collision_prob))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, whose size is a power of two."""
    result = columns / np.float32(math.sqrt(len(columns)))
    stride = 1
    while stride < len(columns):
        pairs = result.reshape(len(columns) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        result = pairs.reshape(columns.shape)
        stride = 2 * stride
    return result


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_unit_vectors(column: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix of L2-normalized rows, zero-padding shorter ones."""
    lengths = pc.list_value_length(column).to_numpy()
    vectors = np.zeros((len(column), lengths.max()))
    vectors[ragged_indices(lengths)] = column.flatten().to_numpy()
    return _l2_normalize(vectors)


def _compute_lsh_buckets(unit_vectors: np.ndarray, table: int) -> np.ndarray:
    """Return one column per vector: its primary bucket in ``table``, then its probe buckets."""
    n_vectors, dim = unit_vectors.shape
    padded_dim = max(AXES, 1 << (dim - 1).bit_length())
    rotated = np.zeros((padded_dim, HASHES_PER_TABLE, n_vectors), np.float32)
    rotated[:dim] = unit_vectors.T[:, None]
    flips = np.random.default_rng(table).integers(
        0, 2, (3, padded_dim, HASHES_PER_TABLE, 1)
    )
    for signs in (2 * flips - 1).astype(np.float32):
        rotated = hadamard_transform(rotated * signs)

    scores = np.concatenate((rotated[:AXES], -rotated[:AXES]))
    nearest = scores.argmax(axis=0)
    max_score = scores.max(axis=0)
    np.put_along_axis(scores, nearest[None], -np.inf, axis=0)
    second_nearest = scores.argmax(axis=0)
    margin = max_score - scores.max(axis=0)

    # A bucket key is the sum of one term per hash, so each probe only replaces one term.
    hash_id = (
        np.arange(HASHES_PER_TABLE, dtype=np.uint64)[:, None]
        + table * HASHES_PER_TABLE
        + 1
    )
    terms, alt_terms = (
        combine(hash_id, axis.astype(np.uint64)) for axis in (nearest, second_nearest)
    )
    probe_idx = np.argsort(margin, axis=0)[:EXTRA_PROBES]
    primary = terms.sum(axis=0, keepdims=True)
    return np.concatenate(
        (primary, primary + np.take_along_axis(alt_terms - terms, probe_idx, axis=0))
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], tables: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_dimension(batches):
        unit_vectors = _to_unit_vectors(chunk["vector"])
        scope = chunk["scope"].to_numpy().view(np.uint64)
        for table in range(tables):
            buckets = combine(scope, _compute_lsh_buckets(unit_vectors, table))
            yield pa.record_batch(
                {
                    "group": buckets.ravel().view(np.int64),
                    "node": np.tile(chunk["node"].to_numpy(), len(buckets)),
                    "at_home": np.arange(buckets.size) < len(chunk),
                }
            )


def _chunk_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(dims == dim)
            chunk_size = math.ceil(_MAX_BATCH_VALUES / max(AXES, dim))
            yield from (
                rows[start : start + chunk_size]
                for start in range(0, len(rows), chunk_size)
            )


def _cosine_similarities(
    tile: pa.Table, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute pairwise cosine similarities. Cross-scope pairs are hash collisions and score -1."""
    unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
    scope = tile["scope"].combine_chunks().dictionary_encode().indices.to_numpy()
    cosines = unit_vectors[first] @ unit_vectors[second].T
    return np.where(np.equal.outer(scope[first], scope[second]), cosines, -1)
