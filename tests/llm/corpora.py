"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOC_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "variant digest node key row count bucket group start stop spans removed score position block "
    "n_words n_links class_id kept_text"
).split()


def words(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def random_text(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, count, alphabet))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for word in words(-seed, num_edits, "qrstuvwxyz"):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, very short and very long texts, null ids, and duplicate ids and rows."""
    duplicate_text = random_text(9001, 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "x"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(9002, 70)),
        (9006, random_text(9003, 70) + " " + duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-3, "größe naïve 日本語 🙂 " * 30),
        (9007, random_text(9004, 150_000)),
        (9008, "y" * 3000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    df = frame(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def row_counter(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns into a Counter of row tuples for order-independent comparison."""
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def brute_force_components(
    ids: Sequence[int | None],
    items: Sequence,
    is_linked: Callable[[object, object], bool],
) -> Counter:
    """Compare all pairs and return each row's id, degree and the minimum id in its connected component."""
    degrees = Counter()
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if is_linked(items[left], items[right]):
            degrees.update((left, right))
            if components[left] is not components[right]:
                components[left] |= components[right]
                for node in components[right]:
                    components[node] = components[left]
    min_ids = [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
    return Counter(
        (ids[node], degrees[node], min_ids[node]) for node in range(len(ids))
    )
