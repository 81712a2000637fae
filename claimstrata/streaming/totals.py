"""Daily claim totals that include the late-arriving rows a watermark would drop."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.columns import pushdown_barrier
from claimstrata.functions.dates import source_time, utc_day
from claimstrata.functions.numbers import MONEY_TOTAL, total_or_zero
from claimstrata.sources.stored import LoadId, StoredTable
from claimstrata.streaming.batches import start_foreach_batch

ALLOWED_LATENESS = timedelta(days=30)

# `latest_event` tracks the event-time high-water mark. Storing it with the totals lets one commit update both.
TOTALS_SCHEMA = (
    f"creation_day date, source_system string, on_time_rows bigint, on_time_amount {MONEY_TOTAL},"
    f" late_rows bigint, late_amount {MONEY_TOTAL}, latest_event timestamp"
)


def update_daily_totals(
    totals: DataFrame, claims: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the totals per creation day and source system, updated with one or more new deliveries.

    A claim is late if it was created more than `allowed_lateness` before the latest claim of all earlier
    deliveries. Claims without a valid creation time, or created after their delivery date, are ignored.
    """
    events = (
        claims.withColumn(
            "event_time", pushdown_barrier(source_time(F.col("creation_date")))
        )
        .withColumn("creation_day", utc_day(F.col("event_time")))
        .filter(F.col("creation_day") <= F.col("delivered_on"))
    )
    # There is one high-water mark per delivery date, which keeps the unpartitioned window and the broadcast small.
    joined = events.join(
        F.broadcast(_max_event_time_before_delivery(totals, events)), "delivered_on"
    )
    lateness_seconds = F.unix_seconds("clock") - F.unix_seconds("event_time")
    is_late = F.coalesce(
        lateness_seconds > allowed_lateness.total_seconds(), F.lit(False)
    )
    increments = joined.select(
        "creation_day",
        "source_system",
        (~is_late).cast("bigint").alias("on_time_rows"),
        F.when(~is_late, F.col("amount")).alias("on_time_amount"),
        is_late.cast("bigint").alias("late_rows"),
        F.when(is_late, F.col("amount")).alias("late_amount"),
        F.col("event_time").alias("latest_event"),
    )
    return (
        increments.unionByName(totals)
        .groupBy("creation_day", "source_system")
        .agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            total_or_zero(F.col("on_time_amount")).alias("on_time_amount"),
            F.sum("late_rows").alias("late_rows"),
            total_or_zero(F.col("late_amount")).alias("late_amount"),
            F.max("latest_event").alias("latest_event"),
        )
    )


def _max_event_time_before_delivery(totals: DataFrame, events: DataFrame) -> DataFrame:
    # The stored totals cover all earlier deliveries. Their delivery date is null, so they sort first.
    preceding_window = Window.orderBy("delivered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        events.select("delivered_on", F.col("event_time").alias("latest_event"))
        .unionByName(totals.select("latest_event"), allowMissingColumns=True)
        .groupBy("delivered_on")
        .agg(F.max("latest_event").alias("latest_event"))
        .select(
            "delivered_on", F.max("latest_event").over(preceding_window).alias("clock")
        )
    )


def start_daily_totals(
    claims: DataFrame,
    totals: StoredTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Apply `update_daily_totals` to each micro-batch. Deliveries must arrive whole and in ascending order."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        totals.overwrite(
            update_daily_totals(
                totals.read_or_empty(TOTALS_SCHEMA), batch_df, allowed_lateness
            ),
            load_id,
        )

    projected_claims = claims.select(
        "source_system", "amount", "creation_date", "delivered_on"
    )
    return start_foreach_batch(
        projected_claims, process_batch, checkpoint, trigger_interval
    )
