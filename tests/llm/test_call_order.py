"""Test tool call ranks against a reference topological sort, using synthetic dependencies."""

import random
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from pathlib import Path

from pyspark.sql import functions as F

from claimstrata.llm.call_order import initial_rank, propagate_ranks
from claimstrata.sources.scratch import materialize
from tests.comparing import assert_same_rows


def compute_actual_ranks(spark, conversations):
    """Run `propagate_ranks` on conversations, each a list of (call, dependency) pairs of log positions."""
    rows = [
        (conv_id, *edge)
        for conv_id, edges in enumerate(conversations)
        for edge in edges
    ]
    dependencies = spark.createDataFrame(
        rows, "conv_id long, caller long, needed long"
    ).select(
        F.struct("conv_id", F.col("caller").cast("string").alias("id")).alias(
            "dependent"
        ),
        F.struct("conv_id", F.col("needed").cast("string").alias("id")).alias("call"),
        initial_rank(F.col("caller")).alias("own"),
        initial_rank(F.col("needed")).alias("rank"),
    )
    ranks = propagate_ranks(materialize(dependencies, "needs"))
    return ranks.selectExpr(
        "call.conv_id",
        "bigint(call.id)",
        "raised.circular",
        "raised.behind",
        "raised.depth",
    )


def compute_expected_ranks(conversations):
    for conv_id, edges in enumerate(conversations):
        graph = {call: [] for edge in edges for call in edge}
        for call, dep in edges:
            graph[call].append(dep)
        sorter, ranks = TopologicalSorter(graph), {}
        with suppress(CycleError):
            sorter.prepare()
        while ready := sorter.get_ready():
            for call in ready:
                ranks[call] = max(
                    [
                        (call, 0),
                        *((ranks[dep][0], ranks[dep][1] + 1) for dep in graph[call]),
                    ]
                )
            sorter.done(*ready)
        yield from (
            (conv_id, call, False, *rank)
            for call, rank in ranks.items()
            if rank != (call, 0)
        )
        yield from (
            (conv_id, call, True, None, 0) for call in graph.keys() - ranks.keys()
        )


def test_long_out_of_order_chains_converge_in_few_iterations(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    reversed_chain = [(call, call + 1) for call in range(500)]
    late_root = [(0, 501), *((call + 1, call) for call in range(500))]
    shared_dependency = [*reversed_chain, *((call, 501) for call in range(501))]
    conversations = [reversed_chain, late_root, shared_dependency]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*-moved*"))
    assert_same_rows(
        compute_actual_ranks(spark, conversations),
        compute_expected_ranks(conversations),
    )
    assert 1 < len(set(checkpoint_dir.glob("*-moved*")) - existing_paths) < 16


def test_flags_cycles_with_their_dependents_and_orders_random_dags(spark, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(0)
    cycles = [
        [(call, (call + 1) % size) for call in range(size)] for size in (1, 2, 16, 21)
    ]
    cycle_with_branches = [*cycles[-1], (3, 40), (40, 41), (30, 5), (31, 30)]
    random_dags = []
    for _ in range(10):
        positions = rng.sample(range(30), 30)
        random_dags.append(
            [
                (positions[n], positions[rng.randrange(max(0, n - 3), n)])
                for n in 2 * [*range(1, 30)]
            ]
        )
    conversations = [*cycles, cycle_with_branches, *random_dags]
    assert_same_rows(
        compute_actual_ranks(spark, conversations),
        compute_expected_ranks(conversations),
    )
