"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

The mix is a sequence of slots, each filled with one block of documents from one source. Block ``k``
(zero-based) of a source with weight ``w`` is released at slot ``floor(k / w)`` and must be
scheduled before slot ``ceil((k + 1) / w)``. Scheduling the released blocks earliest deadline first
meets every deadline (Baruah, Cohen, Plaxton and Varvel, Algorithmica 1996). In any prefix of the
mix, each source is therefore less than one block away from its target share.

Weights are converted to integer shares of a period, after which the schedule repeats. One period
fits in a small table, so each document's position is computed with arithmetic and a lookup,
avoiding a global sort.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from fleetmart.llm.arrays import ragged_indices
from fleetmart.llm.frames import uniform
from fleetmart.operators.joins import lookup

# Divisible by 100 and by every integer up to 10, so common weights need no rounding.
PERIOD = 100_800

_OUTPUT_COLS = [
    "position",
    "slot",
    "block",
    "epoch",
    "release",
    "deadline",
    "target_weight",
]


def count_rows_by_source(
    docs: DataFrame, source_col: str = "source"
) -> dict[str | None, int]:
    """Return the row count per source, raising if there are more than ``PERIOD`` sources."""
    row_counts = (
        docs.groupBy(col(source_col).cast("string")).agg(F.count("*")).take(PERIOD + 1)
    )
    if len(row_counts) > PERIOD:
        raise ValueError(f"{source_col} has more than {PERIOD} values")
    return dict(row_counts)


def compute_temperature_weights(
    row_counts: Mapping[str | None, int], exponent: float = 0.5
) -> dict[str | None, float]:
    """Compute temperature sampling weights: exponent 1 is proportional to size, 0 is uniform."""
    return {source: count**exponent for source, count in row_counts.items()}


def to_integer_weights(weights: Sequence[float]) -> np.ndarray:
    """Reduce positive weights to the smallest integer ratio, at a resolution of ``1 / PERIOD``."""
    scaled = np.array(weights, float) / math.fsum(weights) * PERIOD
    shares = np.maximum(np.rint(scaled), 1).astype(np.int64)
    return shares // math.gcd(*shares)


def build_pfair_schedule(shares: Sequence[int]) -> np.ndarray:
    """Return the source index for each slot in one period. Deadline ties go to the lower index."""
    period, scheduled = sum(shares), [0] * len(shares)
    released_at = defaultdict(list, {0: range(len(shares))})
    ready = []
    order = []
    for slot in range(period):
        for source in released_at.pop(slot, ()):
            heapq.heappush(
                ready, (-(-(scheduled[source] + 1) * period // shares[source]), source)
            )
        _, source = heapq.heappop(ready)
        order.append(source)
        scheduled[source] += 1
        released_at[max(scheduled[source] * period // shares[source], slot + 1)].append(
            source
        )
    return np.array(order, np.int64)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    rows: int | None = None,
    block_rows: int = 8,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample a mix of ``rows`` documents, by default the total row count of the weighted sources.

    Each source is shuffled using ``seed``. A source with more documents than its quota is
    downsampled, and one with fewer is repeated. Weights are relative document counts, need not sum
    to 1, and default to ``compute_temperature_weights``. Each output row is a document with these
    columns added or replaced: ``position`` in the mix, ``slot``, ``block`` (within its source),
    ``epoch`` (number of earlier occurrences), the block's ``release`` and ``deadline``, and the
    source's ``target_weight``. All indices are zero-based.

    Null is treated as a regular source. Sources without a positive weight are excluded, and the
    weight of an empty source is redistributed to the others. Duplicate rows and rows with null ids
    or texts are treated as regular documents. The mix is empty if no weighted source has documents.
    """
    row_counts = count_rows_by_source(docs, source_col)
    weights = compute_temperature_weights(row_counts) if weights is None else weights
    if block_rows < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_rows must be positive, and weights finite and not negative"
        )
    sources = sorted(
        filter(weights.get, row_counts), key=lambda source: (source is None, source)
    )
    sizes = np.array([row_counts[source] for source in sources], np.int64)
    shares = (
        to_integer_weights([weights[source] for source in sources])
        if sources
        else sizes
    )
    order = build_pfair_schedule(shares.tolist())
    quotas = _compute_quotas(
        order, len(sources), sizes.sum() if rows is None else rows, block_rows
    )

    def create_broadcast_df(**columns: Sequence) -> DataFrame:
        return broadcast(docs.sparkSession.createDataFrame(pa.table(columns)))

    names = pa.array(sources, pa.string())
    source_ids = np.arange(len(sources))
    plan = create_broadcast_df(
        source=names, number=source_ids, size=sizes, share=shares, quota=quotas
    )
    source_idx, block_idx = ragged_indices(shares)
    slots = create_broadcast_df(
        number=source_idx,
        turn=block_idx,
        slot_in_period=np.argsort(order, kind="stable"),
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col(source_col).cast("string").alias("source"),
        uniform(lit(seed), id_col, text_col).alias("draw"),
    )

    period = len(order)
    mixed = (
        _rank_within_source(lookup(keyed_docs, plan, ["source"], "inner"))
        .filter("rank < quota")
        .withColumn(
            "epoch", explode(sequence(lit(0), expr("(quota - 1 - rank) div size")))
        )
        .withColumn("taken", expr("epoch * size + rank"))
        .withColumn("block", expr(f"taken div {block_rows}"))
        .withColumn("turn", expr("block % share"))
        .join(slots, ["number", "turn"])
        .withColumn("slot", expr(f"(block div share) * {period} + slot_in_period"))
        .withColumn("position", expr(f"slot * {block_rows} + taken % {block_rows}"))
        .withColumn("release", expr(f"(block * {period}) div share"))
        .withColumn("deadline", expr(f"((block + 1) * {period} + share - 1) div share"))
        .withColumn("target_weight", try_divide("share", lit(period)))
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _OUTPUT_COLS
    ]
    return mixed.select(*passthrough_cols, *_OUTPUT_COLS)


def _compute_quotas(
    order: np.ndarray, num_sources: int, rows: int, block_rows: int
) -> np.ndarray:
    """Return how many of the first ``rows`` positions each source fills."""
    full_periods, remainder = divmod(rows, max(len(order), 1) * block_rows)
    last_period_rows = np.clip(
        remainder - np.arange(len(order)) * block_rows, 0, block_rows
    )
    quotas = np.zeros(num_sources, np.int64)
    np.add.at(quotas, order, full_periods * block_rows + last_period_rows)
    return quotas


def _rank_within_source(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each source, ordered by ``draw``.

    A source of ``n`` rows is split into about ``sqrt(n)`` equal-width bins of ``draw``. One window
    computes cumulative bin counts and another sorts within each bin, so no window partition holds
    more than about ``sqrt(n)`` rows.
    """
    binned = docs.withColumn("bin", floor(col("draw") * ceil(sqrt("size"))))
    source_window = Window.partitionBy("number").orderBy("bin")
    bin_offsets = (
        binned.groupBy("number", "bin")
        .count()
        .select(
            "number",
            "bin",
            (F.sum("count").over(source_window) - col("count")).alias("first"),
        )
    )
    bin_window = Window.partitionBy("number", "bin").orderBy("draw")
    rank = col("first") + row_number().over(bin_window) - 1
    return binned.join(bin_offsets, ["number", "bin"]).withColumn("rank", rank)
