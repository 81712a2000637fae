"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.grouping import aggregate_by
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import (
    materialize,
    materialize_and_count,
    new_scratch_path,
    scratch_scope,
)

_EDGE_COLUMNS = ("left", "right")
_PASSES_IN_NATURAL_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`left`, `right`) to another node with a representative of its `component`.

    Each pass merges every node into the minimum of itself and its neighbours, then drops the resulting self-loops.
    The first passes use the natural node order, which resolves stars and other shallow components. Later passes
    order by a hash reseeded each pass, so even a long chain shrinks by a constant factor: the number of passes is
    logarithmic and each runs on a smaller graph. A high-degree node's neighbours are only aggregated or joined,
    never collected into a list. Each pass is materialized, then cleaned up once the result is written.
    """
    output_path = new_scratch_path(edges.sparkSession, "components")
    with scratch_scope():
        mappings: list[DataFrame] = []
        edges, edge_count = _materialize_edges(edges)
        while edge_count:
            mappings.append(
                materialize(_find_min_neighbours(edges, seed=len(mappings)), "mergers")
            )
            edges, edge_count = _materialize_edges(
                _relabel(edges, mappings[-1], *_EDGE_COLUMNS)
            )
        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        while mappings:
            labels = _relabel(mappings.pop(), labels, "component")
        return write_table(labels, output_path)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter(F.col("left") != F.col("right")).select(
        F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
    )
    return materialize_and_count(undirected.toDF(*_EDGE_COLUMNS).distinct(), "edges")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    if seed < _PASSES_IN_NATURAL_ORDER:
        endpoints = edges.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), "left"
        )
        return aggregate_by(endpoints, ["node"], F.min("left").alias("component"))
    sort_keys = [
        F.struct(F.xxhash64(F.lit(seed), c).alias("order"), F.col(c).alias("name"))
        for c in _EDGE_COLUMNS
    ]
    neighbours = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
        F.least(*sort_keys).alias("first"),
    )
    return aggregate_by(neighbours, ["node"], F.min("first")["name"].alias("component"))


def _relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    hot_keys = HotKeys(df, *([column] for column in columns))
    for column in columns:
        df = lookup_join(
            df, mapping.toDF(column, "merged_into"), [column], hot=hot_keys
        )
        df = df.withColumn(column, F.coalesce("merged_into", column)).drop(
            "merged_into"
        )
    return df
