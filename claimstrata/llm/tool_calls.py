"""Formatting logged conversations with tool calls as canonical JSON. It is all SQL.

A message has `conv_id`, `turn`, `role` and `text`. It may have `tool_calls`, a JSON array of objects with an `id`,
a `name`, `arguments` (an object, or a string that holds one) and `depends_on` (the ids of calls whose results it
needs). A message with the role `tool` is a result, and names its call in `tool_call_id`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.llm.call_order import initial_rank, propagate_ranks
from claimstrata.llm.tool_schemas import ToolRules
from claimstrata.operators.joins import HotKeys, equi_join, lookup_join
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import materialize, new_scratch_path, scratch_scope

ROLES = ("system", "user", "assistant", "tool")
_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
_MESSAGE, _CALL, _RESULT = range(3)


def format_conversations(
    messages: DataFrame, schemas: Mapping[str, Mapping], part_size: int = 1024
) -> DataFrame:
    """Each conversation as a JSON array in `messages`, with sorted keys and no white space.

    Every call is an entry of its own, directly followed by its results. Entries keep the order of the log, except
    that a call is moved behind all that it depends on. `schemas` gives the JSON schema of each tool's arguments.

    A conversation with over `part_size` entries takes several rows, numbered by `part` from 0, so none is ever
    gathered whole. Each row counts its `n_entries`, `n_calls` and `n_results` and lists its `faults`; it is `valid`
    without any. Faulty entries are kept. Repeated rows count once, a null text is empty, null turns come last,
    equal turns are ordered by a hash, and all null `conv_id`s are one conversation. Further columns are ignored,
    and no rows give no rows. Linking and ordering work on an outline without the texts.
    """
    tools = ToolRules(schemas)
    log = _parse_messages(messages)
    outline = materialize(log.withColumn("text", F.lit("")), "outline")
    calls = _extract_calls(outline)
    results = _extract_results(outline)
    links = _link_calls_to_results(calls, results).hint("shuffle_hash")
    call_entries = _call_entries(lookup_join(calls, links, ["call"]), tools)
    hot_results = HotKeys(results, ["call"])

    def entries_of(rows: DataFrame) -> DataFrame:
        linked_results = lookup_join(
            _extract_results(rows), links, ["call"], hot=hot_results
        )
        return (
            _message_entries(rows)
            .union(call_entries)
            .union(_result_entries(linked_results))
        )

    return _assemble_conversations(
        entries_of(log), _assign_overflow_parts(outline, entries_of(outline), part_size)
    )


def _call_key(call_id: Column) -> Column:
    return F.when(call_id.isNotNull(), F.struct("conv_id", call_id.alias("id")))


def _parse_messages(messages: DataFrame) -> DataFrame:
    present = {name.lower() for name in messages.columns}
    optional = (
        (F.col(name) if name in present else F.lit(None)).cast("string").alias(name)
        for name in ("tool_calls", "tool_call_id")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    log = messages.select("conv_id", "turn", "role", text, *optional)
    place = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        F.xxhash64("*").alias("tie"),
        F.lit(-1).alias("index"),
    )
    return log.withColumns(
        {"place": place, "calls": F.from_json("tool_calls", _CALLS_SCHEMA)}
    ).select(
        *("conv_id", "place", "role", "text", "calls", "tool_call_id"),
        ((F.col("text") == "") & (F.zeroifnull(F.array_size("calls")) > 0)).alias(
            "only_calls"
        ),
        ((F.trim("tool_calls") != "") & F.isnull("calls")).alias("unreadable_calls"),
    )


def _extract_results(log: DataFrame) -> DataFrame:
    return log.filter("role = 'tool'").withColumn(
        "call", _call_key(F.col("tool_call_id"))
    )


def _extract_calls(log: DataFrame) -> DataFrame:
    calls = log.select("conv_id", "place", F.posexplode("calls").alias("index", "made"))
    place = F.col("place").withField("index", F.col("index")).alias("place")
    return calls.select(
        "conv_id", place, _call_key(F.col("made.id")).alias("call"), "made.*"
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Per call id: where it goes, and what is wrong with it. `answered_twice` is null if it has no result."""
    path = new_scratch_path(calls.sparkSession, "links")
    named = calls.filter(F.isnotnull("call"))
    repeated = F.min(F.xxhash64("place")) < F.max(F.xxhash64("place"))
    answers = results.groupBy("call").agg(repeated.alias("answered_twice"))
    with scratch_scope():
        nodes = named.groupBy("call").agg(
            F.min("place").alias("logged"), repeated.alias("made_twice")
        )
        nodes = materialize(nodes, "call-ids").withColumn(
            "rank", initial_rank(F.col("logged"))
        )
        needs = named.select(
            "conv_id",
            F.col("call").alias("dependent"),
            F.explode("depends_on").alias("needed"),
        )
        needs = needs.select("dependent", _call_key(F.col("needed")).alias("call"))
        needs = materialize(
            lookup_join(needs, nodes.select("call", "rank"), ["call"]), "needs"
        )
        lacking = (
            needs.filter(F.isnull("rank"))
            .selectExpr("dependent as call", "true as lacks_input")
            .distinct()
        )
        dependents = nodes.selectExpr("call as dependent", "rank as own")
        needs = materialize(
            lookup_join(
                needs.filter(F.isnotnull("rank")), dependents, ["dependent"], "inner"
            ),
            "needs",
        )
        for facts in (answers, lacking, propagate_ranks(needs)):
            nodes = nodes.join(facts.hint("shuffle_hash"), "call", "left")
        # Calls in or behind a cycle stay where they were logged.
        rank = F.when(~F.col("raised.circular"), F.col("raised")).otherwise(
            F.col("rank")
        )
        position = {
            "behind": rank["behind"],
            "depth": rank["depth"],
            "circular": F.col("raised.circular"),
        }
        return write_table(
            nodes.withColumns(position).drop("logged", "rank", "raised"), path
        )


def _entries(rows: DataFrame, kind: int, fields: Column, faults: Column) -> DataFrame:
    """`fields` must be in the order of their names."""
    order = F.struct(
        F.coalesce("behind", "place").alias("behind"),
        F.zeroifnull("depth").alias("depth"),
        F.col("call.id").alias("id"),
        F.lit(kind).alias("kind"),
        "place",
    )
    entry = F.to_json(fields, {"ignoreNullFields": "false"})
    return rows.select(
        "conv_id", order.alias("order"), entry.alias("json"), faults.alias("faults")
    )


def _validation_errors(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def _message_entries(log: DataFrame) -> DataFrame:
    known_role = F.col("role").isin(*ROLES).eqNullSafe(True)
    faults = _validation_errors(
        unknown_role=~known_role, unreadable_calls=F.col("unreadable_calls")
    )
    messages = log.filter(~F.col("role").eqNullSafe("tool") & ~F.col("only_calls"))
    unlinked = messages.withColumns(
        {"behind": F.lit(None), "depth": F.lit(0), "call": _call_key(F.lit(""))}
    )
    return _entries(
        unlinked, _MESSAGE, F.struct(F.col("text").alias("content"), "role"), faults
    )


def _call_entries(calls: DataFrame, tools: ToolRules) -> DataFrame:
    # A variant keeps the members of each object sorted and writes numbers in one form.
    parsed = F.try_parse_json(F.coalesce("arguments", F.lit("{}")))
    calls = equi_join(calls, tools.table(calls.sparkSession), ["name"])
    calls = calls.withColumn("parsed", pushdown_barrier(parsed))
    faults = _validation_errors(
        call_without_id=F.isnull("id"),
        repeated_call_id=F.col("made_twice"),
        missing_result=F.isnull("answered_twice"),
        unknown_dependency=F.col("lacks_input"),
        circular_dependency=F.col("circular"),
        unknown_tool=F.isnull("rules"),
        unreadable_arguments=F.isnull("parsed"),
    )
    violations = tools.violations(F.col("parsed"), F.col("rules"))
    broken = F.transform(violations, lambda rule: F.concat_ws(": ", "name", rule))
    call = F.struct(
        F.coalesce("parsed", F.col("arguments").cast("variant")).alias("arguments"),
        F.sort_array(F.array_distinct(F.coalesce("depends_on", F.array()))).alias(
            "depends_on"
        ),
        *("id", "name"),
    )
    fields = F.struct(F.lit("assistant").alias("role"), call.alias("tool_call"))
    return _entries(
        calls, _CALL, fields, F.concat(faults, F.coalesce(broken, F.array()))
    )


def _result_entries(results: DataFrame) -> DataFrame:
    faults = _validation_errors(
        orphan_result=F.isnull("behind"), repeated_result=F.col("answered_twice")
    )
    return _entries(
        results,
        _RESULT,
        F.struct(F.col("text").alias("content"), "role", "tool_call_id"),
        faults,
    )


def _assign_overflow_parts(
    outline: DataFrame, entries: DataFrame, part_size: int
) -> DataFrame:
    """The `part` of each entry that is not in the first one.

    The entries are sorted across tasks. Each task numbers its own, and the window that joins up those numbers
    sees one row per run of `part_size` of them.
    """
    order = ("conv_id", "order")
    sizes = outline.groupBy("conv_id").agg(
        F.sum(1 + F.zeroifnull(F.array_size("calls"))).alias("at_most")
    )
    if sizes.filter(F.col("at_most") > part_size).isEmpty():
        return entries.selectExpr(*order, "0L as part").limit(0)
    places = materialize(entries.select(*order).distinct(), "places")
    places = places.repartitionByRange(*order).sortWithinPartitions(*order)
    places = materialize(
        places.withColumn("number", F.monotonically_increasing_id()), "numbered-places"
    )
    places = places.withColumn("run", F.expr(f"number div {part_size}"))
    runs = places.groupBy("conv_id", "run").agg(
        F.max("number").alias("last"), F.count("*").alias("size")
    )
    shift = (
        F.sum("size").over(Window.partitionBy("conv_id").orderBy("run"))
        - 1
        - F.col("last")
    )
    numbered = equi_join(
        places,
        runs.withColumn("shift", shift),
        ["conv_id", "run"],
        "inner",
        null_safe=["conv_id"],
    )
    parts = numbered.selectExpr(*order, f"(number + shift) div {part_size} as part")
    return materialize(parts.filter("part > 0"), "parts")


def _assemble_conversations(entries: DataFrame, later_parts: DataFrame) -> DataFrame:
    def count(kind: int) -> Column:
        return F.size(F.filter("entries.order.kind", lambda its_kind: its_kind == kind))

    faults = F.sort_array(F.array_distinct(F.flatten("entries.faults")))
    return (
        equi_join(entries, later_parts, ["conv_id", "order"], null_safe=["conv_id"])
        .groupBy("conv_id", F.zeroifnull("part").alias("part"))
        .agg(
            F.sort_array(F.collect_set(F.struct("order", "json", "faults"))).alias(
                "entries"
            )
        )
        .select(
            *("conv_id", "part"),
            F.size("entries").alias("n_entries"),
            count(_CALL).alias("n_calls"),
            count(_RESULT).alias("n_results"),
            faults.alias("faults"),
            (F.size(faults) == 0).alias("valid"),
            F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]")).alias(
                "messages"
            ),
        )
    )
