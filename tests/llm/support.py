"""Small synthetic corpora and brute-force reference implementations."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from curbline.runtime.frames import create_small_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key document node digest count size bucket lines draw rate label _salt a.b".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("component"))


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, plus conflicting and map-typed columns."""
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, added_columns: Sequence[str] = ()
) -> None:
    assert result.columns == [*input_df.columns, *added_columns]
    row = result.first()
    assert all(row[name] == "mine" for name in CONFLICTING_COLUMNS) and row[
        "component"
    ] == {1: 2}


def random_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def random_text(seed: object, count: int, **replacements: str) -> str:
    """Generate text from random words; ``w3="x"`` replaces the word at index 3."""
    words = enumerate(random_words(seed, count))
    return " ".join(replacements.get(f"w{n}", word) for n, word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def brute_force_groups(
    items: dict, are_linked: Callable[[object, object], bool]
) -> dict:
    edges = (
        pair for pair in combinations(items, 2) if are_linked(*map(items.get, pair))
    )
    return reference_connected_components(items, edges)
