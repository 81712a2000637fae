"""Duplicate claim detection: the same loss recorded under multiple claim ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.functions.claims import claim_number
from claimstrata.functions.columns import all_not_null, pushdown_barrier
from claimstrata.functions.dates import source_date
from claimstrata.operators.components import connected_components
from claimstrata.operators.contracts import CONTRACT_KEY
from claimstrata.operators.grouping import aggregate_by, find_duplicate_candidates
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_table

_CONTRACT_AMOUNT_KEY = [*CONTRACT_KEY, "amount"]
_CONTRACT_AMOUNT_DATE_KEY = [*_CONTRACT_AMOUNT_KEY, "date_of_loss"]


def _min_max_claim_ids() -> list[Column]:
    return [F.min("claim_id").alias("least"), F.max("claim_id").alias("greatest")]


def _find_near_duplicate_entries(entries: DataFrame, max_days_apart: int) -> DataFrame:
    """Return entries that share a contract and amount with another claim id within `max_days_apart` days.

    A date window contains multiple ids exactly when its min and max ids differ, which avoids a self-join.
    """
    entries = materialize(
        find_duplicate_candidates(entries, _CONTRACT_AMOUNT_KEY).distinct(),
        "repeated-sums",
    )
    date_window = Window.partitionBy(*reversed(_CONTRACT_AMOUNT_KEY)).orderBy(
        F.unix_date("date_of_loss")
    )
    range_window = date_window.rangeBetween(-max_days_apart, max_days_apart)
    duplicate_days = (
        aggregate_by(entries, _CONTRACT_AMOUNT_DATE_KEY, *_min_max_claim_ids())
        .withColumn(
            "crowded",
            F.min("least").over(range_window) != F.max("greatest").over(range_window),
        )
        .filter("crowded")
    )
    return lookup_join(
        entries,
        duplicate_days.select(_CONTRACT_AMOUNT_DATE_KEY),
        _CONTRACT_AMOUNT_DATE_KEY,
        "semi",
    )


def _count_ids_in_date_window(entries: DataFrame, max_days_apart: int) -> DataFrame:
    """Count the distinct claim ids within `max_days_apart` days, per contract, amount and date.

    `ids` holds the count, and `least_ids` includes the two smallest ids. To avoid double counting, an entry only
    contributes to the dates in its window that the same id's previous entry did not cover. Each date is
    pre-aggregated to these counts and its two smallest ids before being exploded across those dates.
    """
    window_days = 2 * max_days_apart + 1
    claim_window = Window.partitionBy("claim_id", *_CONTRACT_AMOUNT_KEY).orderBy(
        "date_of_loss"
    )
    new_days = F.least(
        F.datediff("date_of_loss", F.lag("date_of_loss").over(claim_window)),
        F.lit(window_days),
    )
    counts = (
        entries.withColumn("days", new_days)
        .groupBy(*_CONTRACT_AMOUNT_DATE_KEY, "days")
        .agg(F.count("*").alias("ids"))
    )
    smallest_ids = (
        entries.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*reversed(_CONTRACT_AMOUNT_DATE_KEY)).orderBy(
                    "claim_id"
                )
            ),
        )
        .filter("place <= 2")
        .withColumn("days", F.lit(window_days))
    )
    return (
        counts.unionByName(smallest_ids, allowMissingColumns=True)
        .withColumn(
            "shift",
            F.explode(
                F.sequence(max_days_apart + 1 - F.col("days"), F.lit(max_days_apart))
            ),
        )
        .groupBy(
            F.date_add("date_of_loss", "shift").alias("date_of_loss"),
            *_CONTRACT_AMOUNT_KEY,
        )
        .agg(
            F.sum("ids").alias("ids"),
            F.sort_array(F.collect_set("claim_id")).alias("least_ids"),
        )
    )


def find_near_duplicates(claims: DataFrame, max_days_apart: int) -> DataFrame:
    """Return entries that share a contract and non-zero amount with another claim id on a nearby date of loss.

    Each row includes the number of other matching ids and the smallest of them. No pairwise comparison is needed.
    """
    entries = (
        claims.filter(
            all_not_null([*CONTRACT_KEY, "claim_id"]) & (F.col("amount") != 0)
        )
        .select(
            *_CONTRACT_AMOUNT_KEY,
            pushdown_barrier(source_date(F.col("date_of_loss"))).alias("date_of_loss"),
            "claim_id",
        )
        .filter(F.isnotnull("date_of_loss"))
    )
    duplicates = materialize(
        _find_near_duplicate_entries(entries, max_days_apart), "suspects"
    )
    return lookup_join(
        duplicates,
        _count_ids_in_date_window(duplicates, max_days_apart),
        _CONTRACT_AMOUNT_DATE_KEY,
    ).select(
        *_CONTRACT_AMOUNT_DATE_KEY,
        "claim_id",
        (F.col("ids") - 1).alias("other_ids"),
        F.array_remove("least_ids", F.col("claim_id"))[0].alias("least_other_id"),
    )


def _build_claim_edges(claims: DataFrame) -> DataFrame:
    """Build edges from each claim id to the smallest id with the same match key.

    This gives the same connected components as linking all pairs. A match key is a contract key plus either a
    date of loss and an amount, or a claim number and a placeholder amount of 0.
    """
    amount = F.col("amount")
    raw_loss_date = F.col("date_of_loss")
    is_valid_loss = (amount != 0) & source_date(raw_loss_date).isNotNull()
    number_key = F.struct(
        claim_number(F.col("claim_id")).alias("text"), F.lit(0).alias("amount")
    )
    loss_key = F.struct(F.when(is_valid_loss, raw_loss_date).alias("text"), amount)
    keyed_claims = (
        claims.filter(all_not_null(CONTRACT_KEY))
        .select("claim_id", *CONTRACT_KEY, F.inline(F.array(number_key, loss_key)))
        .filter(F.col("text") != "")
    )
    match_key = [*CONTRACT_KEY, "text", "amount"]
    candidates = materialize(
        find_duplicate_candidates(keyed_claims, match_key).distinct(), "repeated-traits"
    )
    shared_keys = aggregate_by(candidates, match_key, *_min_max_claim_ids()).filter(
        F.col("least") != F.col("greatest")
    )
    return (
        lookup_join(candidates, shared_keys, match_key, "inner")
        .select("claim_id", "least")
        .toDF("left", "right")
    )


def group_linked_claims(claims: DataFrame) -> DataFrame:
    """Group claim ids into connected components, returning each id with its group's smallest id and size.

    Two ids on the same contract are linked if they share a claim number, or a date of loss and non-zero amount.
    """
    claims = claims.filter(F.isnotnull("claim_id"))
    members = connected_components(_build_claim_edges(claims)).withColumnRenamed(
        "node", "claim_id"
    )
    groups = aggregate_by(
        members,
        ["component"],
        F.min("claim_id").alias("group_id"),
        F.count("*").alias("size"),
    )
    return (
        claims.select("claim_id")
        .distinct()
        .join(lookup_join(members, groups, ["component"]), "claim_id", "left")
        .select(
            "claim_id",
            F.coalesce("group_id", "claim_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def suspected_duplicate_claims(
    spark: SparkSession, data_dir: str, max_days_apart: int = 3
) -> DataFrame:
    """Report losses that appear to be recorded under multiple claim ids."""
    return find_near_duplicates(
        read_table(spark, data_dir, "bronze_claim"), max_days_apart
    )


def linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim ids grouped by their underlying loss."""
    return group_linked_claims(read_table(spark, data_dir, "bronze_claim"))
