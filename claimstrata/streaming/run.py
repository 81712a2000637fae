"""Start streaming queries by name, using the configured paths."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimstrata.jobs.retention import exclude_purged_claims
from claimstrata.operators.merge import MergeOnReadTable
from claimstrata.settings import Settings
from claimstrata.sources.declarations import CLAIM, CONTRACT, SILVER
from claimstrata.streaming import alerts, contracts, dedup, files, layers, totals
from claimstrata.streaming.batches import read_parquet_stream

_LANDING_SCHEMAS = {
    "claim_landing": f"{CLAIM.as_stored.schema}, delivered_on date",
    "contract_landing": f"{CONTRACT.as_stored.schema}, delivered_on date",
    "silver_landing": SILVER.as_stored.schema,
}


@dataclass(frozen=True)
class Stream:
    """A stream registered in `STREAMS`, with its checkpoint and private tables under `<settings.streams>/<name>/`."""

    spark: SparkSession
    settings: Settings
    name: str
    every: str | None = None

    def start(self) -> StreamingQuery:
        """Resume from the checkpoint and process available data once, or at the interval `every` until stopped."""
        if self.name not in STREAMS:
            raise ValueError(f"unknown stream {self.name!r}; there are {list(STREAMS)}")
        return STREAMS[self.name](self)

    def finish(self) -> int:
        """Flush pending rows and return their count. Call only when no more input is expected."""
        return (
            contracts.flush_pending_claims(get_match_tables(self))
            if self.name == "contract_match"
            else 0
        )

    @property
    def checkpoint(self) -> str:
        """The stream's checkpoint location."""
        return self.own_path("checkpoint")

    def own_path(self, name: str) -> str:
        """Return a path under this stream's directory."""
        return f"{self.settings.path('streams')}/{self.name}/{name}"

    def own_table(self, name: str) -> MergeOnReadTable:
        """Return a table written only by this stream."""
        return MergeOnReadTable(self.spark, self.own_path(name))

    def table(self, setting: str) -> MergeOnReadTable:
        """Return a table shared with the batch jobs."""
        return MergeOnReadTable(self.spark, self.settings.path(setting))

    def source(self, setting: str) -> DataFrame:
        """Read a landing directory as a stream, excluding claims purged before the stream started."""
        source_df = read_parquet_stream(
            self.spark, self.settings.path(setting), _LANDING_SCHEMAS[setting]
        )
        if (
            setting == "claim_landing"
            and self.settings.purge_record
            and self.table("purge_record").exists
        ):
            return exclude_purged_claims(source_df, self.table("purge_record").read())
        return source_df


def get_match_tables(stream: Stream) -> contracts.MatchTables:
    """Return the tables used by the `contract_match` stream."""
    return contracts.MatchTables(*map(stream.own_table, contracts.MatchTables._fields))


def _start_claim_files_stream(stream: Stream) -> StreamingQuery:
    """Ingest each claim file once, into `claims`, `quarantine` and `ledger`."""
    tables = map(stream.own_table, ("claims", "quarantine", "ledger"))
    return files.start_claim_ingest(
        stream.settings.path("claim_files"), *tables, stream.checkpoint, stream.every
    )


def _start_digests_stream(stream: Stream) -> StreamingQuery:
    """Add each new claim ID to the digest table."""
    claims = stream.source("claim_landing")
    algorithm = stream.settings.digest_algorithm
    return layers.start_digest_load(
        claims, stream.table("digests"), stream.checkpoint, stream.every, algorithm
    )


def _start_silver_stream(stream: Stream) -> StreamingQuery:
    """Merge each claim delivery into the silver table."""
    tables = map(stream.table, ("contract_table", "digests", "silver"))
    return layers.start_silver_load(
        stream.source("claim_landing"), *tables, stream.checkpoint, stream.every
    )


def _start_gold_stream(stream: Stream) -> StreamingQuery:
    """Append silver rows to the `published` directory, partitioned by load date."""
    silver = stream.source("silver_landing")
    return layers.start_gold_append(
        silver, stream.own_path("published"), stream.checkpoint, stream.every
    )


def _start_claim_dedup_stream(stream: Stream) -> StreamingQuery:
    """Deduplicate claim rows, appending the first occurrence of each to `claims`."""
    claims = stream.source("claim_landing")
    return dedup.start_claim_dedup(
        claims, stream.own_table("claims"), stream.checkpoint, stream.every
    )


def _start_current_contracts_stream(stream: Stream) -> StreamingQuery:
    """Upsert the latest record for each contract into `contracts`."""
    updates = stream.source("contract_landing")
    return contracts.start_contract_upsert(
        updates, stream.own_table("contracts"), stream.checkpoint, stream.every
    )


def _start_daily_totals_stream(stream: Stream) -> StreamingQuery:
    """Maintain daily totals of on-time and late claims in `totals`."""
    claims = stream.source("claim_landing")
    return totals.start_daily_totals(
        claims, stream.own_table("totals"), stream.checkpoint, stream.every
    )


def _start_contract_match_stream(stream: Stream) -> StreamingQuery:
    """Write each claim to `matches` once its contract arrives or the wait times out."""
    sources = stream.source("claim_landing"), stream.source("contract_landing")
    return contracts.start_contract_match(
        *sources, get_match_tables(stream), stream.checkpoint, stream.every
    )


def _start_loss_alerts_stream(stream: Stream) -> StreamingQuery:
    """Append to `alerts` when a contract's total in `balances` first reaches a threshold."""
    tables = map(stream.own_table, ("alerts", "balances"))
    return alerts.start_loss_alerts(
        stream.source("silver_landing"), *tables, stream.checkpoint, stream.every
    )


STREAMS: dict[str, Callable[[Stream], StreamingQuery]] = {
    "claim_files": _start_claim_files_stream,
    "digests": _start_digests_stream,
    "silver": _start_silver_stream,
    "gold": _start_gold_stream,
    "claim_dedup": _start_claim_dedup_stream,
    "current_contracts": _start_current_contracts_stream,
    "daily_totals": _start_daily_totals_stream,
    "contract_match": _start_contract_match_stream,
    "loss_alerts": _start_loss_alerts_stream,
}
