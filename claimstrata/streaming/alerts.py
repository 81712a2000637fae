"""Alerts on contracts whose cumulative loss reaches a threshold.

State is stored in a balances table, because Spark's keyed state would send all rows of a hot contract to one
task. The table has one row per contract, and each micro-batch upserts the rows of the contracts it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.numbers import MONEY_TOTAL, money, total_or_zero
from claimstrata.operators.merge import MergeKey, prefilter_by_batch_keys, upsert
from claimstrata.sources.scratch import materialize
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import start_foreach_batch

THRESHOLDS = (100_000, 1_000_000, 10_000_000)

_CONTRACT = "contract_source_system_id"
# `peak` is the highest running total so far, which determines the alerts that have already been raised.
BALANCE_SCHEMA = f"{_CONTRACT} bigint, running_value {MONEY_TOTAL}, transactions bigint, peak {MONEY_TOTAL}"


def compute_running_balances(
    opening_balances: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return each contract's running balance and `earlier_peak` after each new load that contains the contract.

    Rows are pre-aggregated by load, so the window has one row per load even for a hot contract.
    """
    load_totals = (
        silver.filter(F.isnotnull(_CONTRACT))
        .groupBy(_CONTRACT, "system_timestamp")
        .agg(
            total_or_zero(money(F.col("conformed_value"))).alias("running_value"),
            F.count("*").alias("transactions"),
        )
    )
    # The opening balance has a null load timestamp, so it sorts first.
    running_window = Window.partitionBy(_CONTRACT).orderBy("system_timestamp")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        load_totals.unionByName(opening_balances, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("running_value", "transactions")
            }
        )
        .withColumn(
            "earlier_peak",
            F.max(F.greatest("peak", "running_value")).over(preceding_window),
        )
        .filter(F.isnotnull("system_timestamp"))
        .drop("peak")
    )


def get_closing_balances(balances: DataFrame) -> DataFrame:
    """Return each contract's latest balance from `compute_running_balances`, in the opening balance schema."""
    return balances.groupBy(_CONTRACT).agg(
        F.max_by("running_value", "transactions").alias("running_value"),
        F.max("transactions").alias("transactions"),
        F.max(F.greatest("earlier_peak", "running_value")).alias("peak"),
    )


def detect_threshold_crossings(
    balances: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return one alert for each threshold that a contract's balance reaches for the first time."""
    threshold = F.col("threshold")
    earlier_peak = F.col("earlier_peak")
    return (
        balances.withColumn(
            "threshold", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter(
            (F.col("running_value") >= threshold)
            & (earlier_peak.isNull() | (earlier_peak < threshold))
        )
        .select(
            _CONTRACT,
            "threshold",
            F.col("system_timestamp").alias("alerted_at"),
            "running_value",
            "transactions",
        )
    )


def start_loss_alerts(
    silver: DataFrame,
    alerts: StoredTable,
    balances: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    thresholds: Sequence[int] = THRESHOLDS,
) -> StreamingQuery:
    """Append an alert when a contract's total first reaches a threshold. Crossing it again raises no new alert.

    The stream must deliver complete loads (all rows of one `system_timestamp`) in ascending order. The total is
    checked after each load, even when a micro-batch contains several.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if balances.has(load_id):
            return
        opening_balances = (
            prefilter_by_batch_keys(balances, batch_df, [_CONTRACT])
            if balances.exists
            else balances.read_or_empty(BALANCE_SCHEMA)
        )
        running_balances = materialize(
            compute_running_balances(opening_balances, batch_df), "balances"
        )
        alerts.append(detect_threshold_crossings(running_balances, thresholds), load_id)
        # Update the balances last, so a replayed batch sees the same state as the first attempt.
        upsert(
            balances,
            get_closing_balances(running_balances),
            MergeKey((_CONTRACT,)),
            load_id,
        )

    return start_foreach_batch(
        silver.select(_CONTRACT, "conformed_value", "system_timestamp"),
        process_batch,
        checkpoint,
        trigger_interval,
    )
