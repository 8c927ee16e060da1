"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each
set is represented by a MinHash signature of 128 tokens. A bucket is split by sampling an average of
``1 / threshold`` tokens and assigning each set to one child bucket per sampled token it contains.
A pair at the threshold therefore shares one child on average, while less similar pairs are quickly
separated. Small buckets are searched by brute force, as are dense buckets, whose sets are too
similar to separate by splitting. The runs needed for the target recall execute in parallel.

Sampling depends only on a bucket's path, so three levels are expanded before each shuffle.
Every link is verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    getbit,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from fleetmart.llm.arrays import (
    sizes_to_offsets,
    ragged_indices,
    mix64,
    run_offsets,
    run_starts,
    slices_by_weight,
    label_connected_components,
)
from fleetmart.llm.frames import (
    attach,
    digest,
    stored,
    sanitize_text,
    uniform,
    with_computed_columns,
    wrap_rows,
)
from fleetmart.llm.links import SimilarityMeasure, cluster_candidates, assign_node_ids
from fleetmart.llm.texts import Texts, Words, chunk_slices
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.operators.ranking import first_per_key

NUM_MINHASH_TOKENS = 128
SMALL_BUCKET = 256

_LEVELS_PER_SPLIT = 3
_MAX_SPLITS = 12
# Run each split after the first twice so that recall does not degrade with depth.
_RUNS_PER_SPLIT = 2
# A bucket is dense if its mean pairwise similarity is at least this fraction of the threshold.
_DENSE_SHARE = 0.75
_MAX_BATCH_PAIRS = 32_768
_MAX_BATCH_CELLS = 2**22
_GROUP_SCHEMA = "group long, node long, leader long"


@dataclass(frozen=True)
class SearchPlan:
    """The number of runs and the minimum number of shared tokens for a candidate pair."""

    runs: int
    min_shared_tokens: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> SearchPlan:
        """Build a plan for the worst case: a pair at the threshold that goes through every split."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        n_shared = np.arange(NUM_MINHASH_TOKENS + 1)
        binom_coeffs = np.array(
            [float(math.comb(NUM_MINHASH_TOKENS, count)) for count in n_shared]
        )
        pmf = (
            binom_coeffs
            * threshold**n_shared
            * (1 - threshold) ** (NUM_MINHASH_TOKENS - n_shared)
        )
        min_shared = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))

        min_samples, extra_prob = divmod(1 / threshold, 1)
        survival_prob = np.ones(NUM_MINHASH_TOKENS + 1)
        for _ in range(_MAX_SPLITS):
            survival_prob = 1 - (1 - survival_prob) ** _RUNS_PER_SPLIT
            for _ in range(_LEVELS_PER_SPLIT):
                miss_prob = 1 - survival_prob * n_shared / NUM_MINHASH_TOKENS
                survival_prob = 1 - miss_prob**min_samples * (
                    1 - extra_prob + extra_prob * miss_prob
                )
        for runs in range(1, 1000):
            if (pmf * (1 - (1 - survival_prob) ** runs))[min_shared:].sum() >= recall:
                return cls(runs, min_shared)
        raise ValueError("no number of runs reaches this recall at so low a threshold")


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. Each link is found with probability at
    least ``recall``, and identical texts are always linked. Returns all rows, with these columns
    added or replaced: ``n_links``, the number of other rows linked to the row, and ``class_id``,
    the smallest id in its connected component.

    Texts that are null or have no words are never linked. Duplicate rows count as ordinary copies.
    Rows with a null id are clustered but never supply the ``class_id``.
    """
    plan = SearchPlan.for_recall(threshold, recall)
    doc_id = col(id_col).cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        digest(text_col).alias("digest"),
        sanitize_text(text_col),
    )
    nodes = assign_node_ids(_minhash_distinct_texts(texts, shingle_words))
    groups = stored(_find_candidate_groups(nodes, threshold, plan))

    candidates = nodes.join(groups.select("node").distinct(), "node")
    representatives = candidates.select(
        "node", "copies", "digest", col("first_id").alias("doc_id")
    )
    payloads = stored(
        lookup(texts, representatives, ["digest", "doc_id"], "inner")
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
    )
    similarity_fn = partial(_jaccard_similarities, shingle_words=shingle_words)
    measure = SimilarityMeasure(similarity_fn, threshold, halfway=(1 + threshold) / 2)
    clusters = cluster_candidates(nodes, groups, payloads, measure)
    return attach(docs, clusters, {"digest": digest(text_col)}).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "class_id": coalesce("class_id", doc_id),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **cluster_options: float,
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, unchanged.

    Rows with the same id and text are deduplicated. Distinct texts that share a cluster's smallest
    id are all kept, as are distinct texts in a cluster that has only null ids.
    """
    keyed = wrap_rows(docs, id_col, text_col).withColumn(
        "key", digest("doc_id", "text")
    )
    clusters = cluster_by_jaccard(keyed.drop("row"), **cluster_options)
    canonical_keys = clusters.filter(col("doc_id").eqNullSafe(col("class_id"))).select(
        "key"
    )
    row_hash = xxhash64(col("row").cast("string"))
    return first_per_key(
        keyed.join(canonical_keys, "key", "semi"), ["key"], [row_hash]
    ).select("row.*")


def _minhash_distinct_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct text with its MinHash signature, skipping texts with no words."""
    minhash = partial(_compute_minhash_signatures, shingle_words=shingle_words)
    return (
        with_computed_columns(
            texts, minhash, "tokens binary, bits long, bytes long", col("text")
        )
        .filter(length("tokens") > 0)
        .groupBy("digest", "tokens", "bits", "bytes")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )


def _compute_minhash_signatures(text: pa.Array, shingle_words: int) -> list:
    """Return each text's 16-bit MinHash tokens, a 1-bit sketch of the first 64, and its byte size."""
    words = Words.of(text, lower=True)
    row_idx, shingles = words.shingles(shingle_words)
    starts = run_offsets(row_idx)[:-1]
    values = shingles.astype(np.uint32) | 1
    factors = (
        mix64(np.arange(1, NUM_MINHASH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    min_hashes = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    tokens = mix64(min_hashes.astype(np.uint64)).astype("<u2")

    bits = np.zeros(len(text), np.int64)
    bits[row_idx[starts]] = (
        np.packbits(tokens[:, :64] & 1, axis=1).view(np.int64).ravel()
    )
    packed = Texts(
        tokens.ravel().view(np.uint8),
        sizes_to_offsets((words.counts > 0) * 2 * NUM_MINHASH_TOKENS),
    )
    return [packed.column(), bits, np.diff(words.texts.bounds)]


def _decode_tokens(column: pa.Array) -> np.ndarray:
    return Texts.of(column).data.view("<u2").reshape(-1, NUM_MINHASH_TOKENS)


def _find_candidate_groups(
    nodes: DataFrame, threshold: float, plan: SearchPlan
) -> DataFrame:
    """Split buckets until each is small or dense. Any still large at the end count as dense."""
    tokens = nodes.select("node", "tokens")
    pending = tokens.withColumn("path", lit(0))
    runs = plan.runs
    small_dfs = []
    dense_dfs = []
    for split in range(1, _MAX_SPLITS + 1):
        paths = _split_buckets(pending, runs, threshold)
        sizes = (
            paths.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        members = stored(lookup(paths, sizes, ["path"], "inner"))
        small_dfs.append(members.filter(col("size") <= SMALL_BUCKET))
        large_buckets = members.filter(col("size") > SMALL_BUCKET)
        if large_buckets.isEmpty():
            break

        is_dense = (_mean_similarity() >= _DENSE_SHARE * threshold) | lit(
            split == _MAX_SPLITS
        )
        by_bucket = large_buckets.join(nodes, "node").groupBy("path")
        density_flags = stored(
            by_bucket.agg(F.min("node").alias("leader"), is_dense.alias("dense"))
        )
        labeled = large_buckets.join(density_flags, "path")
        dense_dfs.append(
            labeled.filter("dense").select(col("path").alias("group"), "node", "leader")
        )
        if density_flags.filter(~col("dense")).isEmpty():
            break
        pending = labeled.filter(~col("dense")).join(tokens, "node")
        runs = _RUNS_PER_SPLIT

    sets = collect_list(struct("node", "tokens")).alias("sets")
    buckets = union_by_name(small_dfs).join(tokens, "node").groupBy("path").agg(sets)
    brute_force = partial(_search_small_buckets, min_shared=plan.min_shared_tokens)
    return union_by_name(
        [buckets.mapInArrow(brute_force, _GROUP_SCHEMA).distinct(), *dense_dfs]
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from the bias of each bit in ``bits``."""
    biases = [2 * avg(getbit("bits", lit(pos))) - 1 for pos in range(64)]
    return aggregate(array(*biases), lit(0.0), lambda acc, bias: acc + bias * bias) / 64


def _split_buckets(members: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Assign each set to sub-buckets of its current bucket, in ``runs`` independent runs."""

    def expand_paths(paths: DataFrame, n_branches: Column) -> DataFrame:
        exploded = paths.withColumn("branch", explode(sequence(lit(1), n_branches)))
        return exploded.select(
            "node", "tokens", xxhash64("path", "branch").alias("path")
        )

    n_samples = floor(uniform("path") + 1 / threshold)
    sampled_token = substring(
        "tokens", 2 * pmod("path", lit(NUM_MINHASH_TOKENS)).cast("int") + 1, 2
    )
    paths = expand_paths(members, lit(runs))
    for _ in range(_LEVELS_PER_SPLIT):
        paths = expand_paths(paths, n_samples).withColumn(
            "path", xxhash64("path", sampled_token)
        )
    return paths.select("path", "node")


def _search_small_buckets(
    batches: Iterator[pa.RecordBatch], min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Compare all signatures in each bucket and group candidate pairs into connected components."""
    for batch in batches:
        all_sizes = pc.list_value_length(batch["sets"]).to_numpy().astype(np.int64)
        for chunk in slices_by_weight(
            all_sizes * (all_sizes - 1) // 2, _MAX_BATCH_PAIRS
        ):
            sets = batch["sets"][chunk].flatten()
            sizes = all_sizes[chunk]
            node = sets.field("node").to_numpy()
            tokens = _decode_tokens(sets.field("tokens"))
            bucket_idx, pos = ragged_indices(sizes)
            left, offset = ragged_indices(sizes[bucket_idx] - pos - 1)
            right = left + offset + 1
            is_candidate = (tokens[left] == tokens[right]).sum(
                axis=1, dtype=np.uint8
            ) >= min_shared
            root = label_connected_components(
                len(node), left[is_candidate], right[is_candidate]
            )

            # Derive the group id from its members so that groups can be deduplicated across runs.
            group_id = np.zeros(len(node), np.uint64)
            leader = node.copy()
            np.add.at(group_id, root, mix64(~node.view(np.uint64)))
            np.minimum.at(leader, root, node)
            groups = {
                "group": group_id[root].view(np.int64),
                "node": node,
                "leader": leader[root],
            }
            yield pa.record_batch(groups).filter(np.bincount(root)[root] > 1)


def _jaccard_similarities(
    tile: pa.Table, first: np.ndarray, second: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute pairwise Jaccard similarities.

    Intersection sizes are a product of incidence matrices over the shingles in two or more texts.
    """
    text = tile["text"].combine_chunks()
    row_idx_chunks, hash_chunks = [], []
    for chunk in chunk_slices(text):
        row_idx, shingles = Words.of(text[chunk], lower=True).shingles(shingle_words)
        row_idx_chunks.append(row_idx + chunk.start)
        hash_chunks.append(shingles)
    row_idx = np.concatenate(row_idx_chunks)
    hashes = np.concatenate(hash_chunks)
    order = np.argsort(hashes, kind="stable")
    order = order[run_starts(hashes[order], row_idx[order])]
    row_idx = row_idx[order]
    doc_freq = np.diff(run_offsets(hashes[order]))
    sizes = np.bincount(row_idx, minlength=len(text))

    row_idx = row_idx[np.repeat(doc_freq > 1, doc_freq)]
    doc_freq = doc_freq[doc_freq > 1]
    col_idx = ragged_indices(doc_freq)[0]
    offsets = sizes_to_offsets(doc_freq)
    intersection = np.zeros((len(first), len(second)))
    for col_slice in slices_by_weight(
        np.full(len(doc_freq), len(text)), _MAX_BATCH_CELLS
    ):
        cells = slice(offsets[col_slice.start], offsets[col_slice.stop])
        incidence = np.zeros((len(text), col_slice.stop - col_slice.start), np.float32)
        incidence[row_idx[cells], col_idx[cells] - col_slice.start] = 1
        intersection += incidence[first] @ incidence[second].T
    return intersection / (np.add.outer(sizes[first], sizes[second]) - intersection)
