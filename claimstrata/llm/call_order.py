"""A topological order of tool calls that stays as close to their log as it can. It is all SQL.

A call's rank says where it goes: `depth` steps behind the entry logged at `behind`. Each call offers a rank just
above its own to the calls that need it, pass after pass, until no offer raises any. A log that is in order thus
takes one pass. If a few passes do not settle a conversation, its calls also get shortcuts up their chains, which
double in length each time, so the passes that a displaced chain takes grow with the logarithm of its length.

A rank remembers the calls that passed it on in its `path`. If it comes back to one of them it has gone round a
cycle and becomes `circular`, which outranks all others and so reaches everything that depends on the cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.operators.joins import HotKeys, equi_join, lookup_join
from claimstrata.sources.scratch import materialize, materialize_and_count

_PASSES_BEFORE_POINTER_JUMPING = 4


def initial_rank(place: Column) -> Column:
    """The rank of a call that stays at its place in the log."""
    return F.struct(
        F.lit(False).alias("circular"),
        place.alias("behind"),
        F.lit(0).cast("long").alias("depth"),
        F.array().cast("array<string>").alias("path"),
    )


def propagate_ranks(needs: DataFrame) -> DataFrame:
    """Each `call` whose rank must be `raised` to lie above those of all calls that it needs.

    `needs` is a stored table with a row per dependency: the `dependent` with its `own` logged rank, and the `call`
    that it needs with that one's logged `rank`. Both are structs of `conv_id` and `id`.
    """
    needs = needs.withColumn("steps", F.lit(1).cast("long"))
    hot = HotKeys(needs, ["call"])
    moved, any_moved = materialize_and_count(_max_candidate_ranks(needs), "moved")
    raised, passes, shortcuts = moved, 1, None
    while any_moved:
        offering = lookup_join(needs.drop("rank"), moved, ["call"], "inner", hot=hot)
        if passes >= _PASSES_BEFORE_POINTER_JUMPING:
            raised = materialize(_max_rank_per_call(raised), "raised")
            if shortcuts is None or shortcuts.isEmpty():
                shortcuts, longest_chain = materialize_and_count(
                    _find_critical_dependencies(needs, raised, moved), "shortcuts"
                )
            shortcuts = materialize(
                _jump_pointers(shortcuts).filter(F.col("steps") <= longest_chain),
                "shortcuts",
            )
            offering = offering.unionByName(_with_current_ranks(shortcuts, raised))
        no_higher = F.col("rank").dropFields("path") <= F.col("raised").dropFields(
            "path"
        )
        higher = equi_join(
            _max_candidate_ranks(offering),
            raised.toDF("call", "raised"),
            ["call"],
            "anti",
            condition=no_higher,
        )
        moved, any_moved = materialize_and_count(higher, "moved")
        raised, passes = raised.union(moved), passes + 1
    return _max_rank_per_call(raised).toDF("call", "raised")


def _max_rank_per_call(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy("call").agg(F.max("rank").alias("rank"))


def _max_candidate_ranks(needs: DataFrame) -> DataFrame:
    """The highest `rank` that each dependent `call` is offered, if it is above its logged one."""
    rank = F.col("rank")
    path = F.array_append(rank["path"], F.col("call.id"))
    next_rank = rank.withField("depth", rank["depth"] + F.col("steps")).withField(
        "path", path
    )
    circular = initial_rank(F.lit(None)).withField("circular", F.lit(True))
    offer = F.when(
        rank["circular"] | F.array_contains(path, F.col("dependent.id")), circular
    ).otherwise(next_rank)
    return _max_rank_per_call(
        needs.filter(offer > F.col("own")).select(
            F.col("dependent").alias("call"), offer.alias("rank")
        )
    )


def _with_current_ranks(needs: DataFrame, raised: DataFrame) -> DataFrame:
    joined = lookup_join(needs, raised.toDF("call", "raised"), ["call"])
    return joined.withColumn("rank", F.coalesce("raised", "rank")).drop("raised")


def _find_critical_dependencies(
    needs: DataFrame, raised: DataFrame, moved: DataFrame
) -> DataFrame:
    """For each call of the conversations in which any has just moved, the need that holds it back most."""
    unsettled = moved.select("call.conv_id").distinct()
    open_needs = lookup_join(
        needs.select("*", "call.conv_id"),
        unsettled,
        ["conv_id"],
        "semi",
        null_safe=["conv_id"],
    )
    need = F.max(F.struct("rank", "call", "own", "steps")).alias("need")
    return (
        _with_current_ranks(open_needs, raised)
        .groupBy("dependent")
        .agg(need)
        .select("dependent", "need.*")
    )


def _jump_pointers(shortcuts: DataFrame) -> DataFrame:
    """Each shortcut, continued by the one that starts where it ends."""
    onward = shortcuts.select(F.col("dependent").alias("via"), "call", "rank")
    first_halves = shortcuts.select(
        "dependent",
        "own",
        F.col("call").alias("via"),
        (2 * F.col("steps")).alias("steps"),
    )
    return lookup_join(first_halves, onward, ["via"], "inner").drop("via")
