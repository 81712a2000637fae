"""Run jobs by name, in order, with support for resuming an interrupted run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.dates import as_utc
from claimstrata.jobs import (
    bronze,
    compaction,
    digests,
    gold,
    repairs,
    retention,
    silver,
)
from claimstrata.operators.lines import with_parsed_dates
from claimstrata.operators.merge import MergeOnReadTable
from claimstrata.settings import Settings
from claimstrata.sources.declarations import CLAIM, CONTRACT, DIGEST, DeclaredTable
from claimstrata.sources.digest_service import DigestService
from claimstrata.sources.feeds import (
    Paths,
    TextFiles,
    list_files,
    read_extract,
    read_numbered_lines,
)
from claimstrata.sources.files import HadoopFileSystem
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.stored import LoadId, StoredTable

log = logging.getLogger(__name__)

JobMetrics = dict[str, int]

FILES_TO_GOLD_JOBS = ("digests", "silver", "gold")
_REJECTED_STATUSES = (bronze.MALFORMED, bronze.INCOMPLETE_HEADER)


@dataclass
class RunContext:
    """State shared by the jobs of one run. The run time identifies the run; each feed is read and parsed once."""

    spark: SparkSession
    settings: Settings
    time: datetime
    jobs: Sequence[str]
    since: datetime | None = None
    finished: set[str] = field(default_factory=set)

    @property
    def name(self) -> str:
        """The run name used in progress markers and load IDs."""
        return f"run-{self.time:%Y%m%dT%H%M%S.%f}"

    @property
    def at(self) -> Column:
        """The run timestamp written to output rows, as a literal column."""
        return F.lit(self.time)

    def table(self, setting: str) -> MergeOnReadTable:
        """Open the current version of the table at the configured path."""
        return MergeOnReadTable(self.spark, self.settings.path(setting))

    def quarantine(self, table_name: str) -> StoredTable:
        """Return the quarantine table for records rejected from the named table."""
        return StoredTable(
            self.spark, f"{self.settings.path('quarantine')}/{table_name}"
        )

    @cached_property
    def claim_files(self) -> bronze.ParsedFeed:
        """The parsed claim files. The first access quarantines invalid lines and changed headers."""
        return self.screened(self.settings.path("claim_files"), CLAIM)

    @cached_property
    def claim_feed(self) -> DataFrame:
        """The rows of the claim files that have all columns."""
        return self.retained(
            self.accepted(self.claim_files)
            if self.settings.quarantine
            else self._extract(CLAIM)
        )

    @cached_property
    def claim_ids(self) -> DataFrame:
        """The `claim_id` of every row in the claim files, even if other columns are missing."""
        if self.settings.quarantine:
            self.accepted(self.claim_files, against=[bronze.MALFORMED])
            return self.retained(self.claim_files.lines.filter("well_formed"))
        if {"bronze", "silver"} & set(self.jobs):
            return self.claim_feed
        return self.retained(
            self._extract(
                CLAIM,
                ["claim_id", "creation_date"] if self._has_purges else ["claim_id"],
            )
        )

    @cached_property
    def contract_feed(self) -> DataFrame:
        """Like `claim_feed`, for the contract files."""
        if not self.settings.quarantine:
            return self._extract(CONTRACT)
        return self.accepted(
            self.screened(self.settings.path("contract_files"), CONTRACT)
        )

    def deliveries(self) -> silver.BronzeInputs:
        """Read all claims and contracts delivered so far, along with the stored digests."""
        return silver.BronzeInputs(
            *(
                self.table(name).read()
                for name in ("claim_table", "contract_table", "digests")
            )
        )

    def screened(
        self,
        paths: Paths,
        table: DeclaredTable,
        load_ids: Mapping[str, LoadId] | None = None,
    ) -> bronze.ParsedFeed:
        """Parse files into the table's storage types, and quarantine rejected lines and changed headers.

        Quarantine writes are idempotent per run, or per file if `load_ids` maps file names to load IDs.
        """

        def write_to_quarantine(df: DataFrame, quarantine: StoredTable) -> None:
            if load_ids is None:
                quarantine.append(df, LoadId(self.name))
            else:
                loaded_files = [
                    name
                    for name, load_id in load_ids.items()
                    if quarantine.has(load_id)
                ]
                quarantine.commit(
                    [
                        quarantine.stage(
                            df.filter(~F.col("file_name").isin(loaded_files))
                        )
                    ],
                    loads=load_ids.values(),
                )

        feed = bronze.parse_feed(
            TextFiles.read(self.spark, paths),
            table.as_stored,
            self.settings.by_position,
        )
        write_to_quarantine(feed.rejects, self.quarantine(table.name))
        if feed.counts["changed_headers"]:
            write_to_quarantine(
                feed.changed_headers, self.quarantine(f"{table.name}_headers")
            )
        log.info("%s: %s", table.name, feed.counts)
        return feed

    def accepted(
        self, feed: bronze.ParsedFeed, against: Sequence[str] = _REJECTED_STATUSES
    ) -> DataFrame:
        """Return the feed's rows, or raise if the share of lines with a status in `against` exceeds the configured limit."""
        rejected_count = sum(feed.counts[status] for status in against)
        max_share = self.settings.max_malformed_share
        line_count = sum(
            feed.counts[status] for status in (bronze.LOADED, *_REJECTED_STATUSES)
        )
        if max_share is not None and rejected_count > max_share * line_count:
            raise ValueError(
                f"{rejected_count} of {line_count} lines are malformed or lack a column, more than {max_share:.1%}"
            )
        return feed.rows.drop("file_name")

    def retained(self, claims: DataFrame) -> DataFrame:
        """Filter out previously purged claims."""
        if not self._has_purges:
            return claims
        return materialize(
            retention.exclude_purged_claims(claims, self.table("purge_record").read()),
            "retained",
        )

    @property
    def _has_purges(self) -> bool:
        return bool(self.settings.purge_record) and self.table("purge_record").exists

    def _extract(self, table: DeclaredTable, columns: Sequence[str] = ()) -> DataFrame:
        """Read well-formed files. If `columns` is given, select those columns and require only the first."""
        path = self.settings.path("claim_files" if table is CLAIM else "contract_files")
        optional_columns = set(table.names) - {columns[0]} if columns else ()
        df = read_extract(
            self.spark, path, table, self.settings.multi_line, optional_columns
        )
        return materialize(df.select(*columns or table.names), "feed")


def _run_validation(run: RunContext) -> JobMetrics:
    """Validate both feeds against their declared schemas, reporting the line number and reasons for each reject."""
    metrics = {}
    for setting, table in (("claim_files", CLAIM), ("contract_files", CONTRACT)):
        run_dir = f"{run.settings.path('screened')}/{run.name}"
        output_path = (
            HadoopFileSystem(run.spark, run_dir).new_folder(run_dir, table.name).path
        )
        rejects = bronze.screen_lines(
            read_numbered_lines(run.spark, run.settings.path(setting)),
            table,
            output_path,
        )
        metrics[f"{table.name}_rejects"] = rejects.count()
    return metrics


def _run_bronze(run: RunContext) -> JobMetrics:
    """Append both feeds to the bronze tables, using the run date as the delivery date."""
    delivery_date = run.time.date()
    load_id = LoadId(run.name)
    return {
        "claim_rows": bronze.append_delivery(
            run.claim_feed, run.table("claim_table"), delivery_date, load_id
        ),
        "contract_rows": bronze.append_delivery(
            run.contract_feed, run.table("contract_table"), delivery_date, load_id
        ),
    }


def _run_typed_claims(run: RunContext) -> JobMetrics:
    """Append claim rows to the typed claims table, with parsed dates and the source file name."""
    run.accepted(run.claim_files)
    run.table("typed_claims").append(
        with_parsed_dates(run.retained(run.claim_files.rows), CLAIM), LoadId(run.name)
    )
    return run.claim_files.counts


def _run_digests(run: RunContext) -> JobMetrics:
    """Compute digests for new claim IDs. The claim files only need a `claim_id` column."""
    return digests.load_digests(
        run.claim_ids, run.table("digests"), run.at, run.settings.digest_algorithm
    )._asdict()


def _run_digest_requests(run: RunContext) -> JobMetrics:
    """Request digests for new claim IDs from the digest service and store the responses."""
    service = DigestService(
        run.settings.path("digest_service"), run.settings.service_connections
    )
    return {
        "calls": digests.request_digests(
            run.claim_ids, run.table("digests"), run.table("responses"), service
        )
    }


def _run_digest_responses(run: RunContext) -> JobMetrics:
    """Load valid digest service responses into the digest table."""
    return {
        "added_ids": digests.load_responses(
            run.table("responses").read(), run.table("digests"), run.at
        )
    }


def _run_silver(run: RunContext) -> JobMetrics:
    """Conform the claim files and insert transactions with new keys."""
    digest_table = run.table("digests")
    # A missing digest table is an error, unless this run's digest job found no IDs to write.
    stored_digests = (
        digest_table.read_or_empty(DIGEST.schema)
        if "digests" in run.finished
        else digest_table.read()
    )
    inputs = silver.BronzeInputs(run.claim_feed, run.contract_feed, stored_digests)
    return {
        "added_rows": silver.load_silver(
            inputs, run.table("silver"), run.at, LoadId(run.name)
        )
    }


def _run_silver_incremental(run: RunContext) -> JobMetrics:
    """Merge unprocessed claim files into silver, using the stored contracts and digests."""
    table = run.table("silver")
    source_files = list_files(run.spark, run.settings.path("claim_files"))
    # Files are identified by name and size, so a corrected file is reprocessed if its size has changed.
    load_ids = {
        path: LoadId(f"file {entry.name}", entry.size)
        for path, entry in source_files.items()
    }
    new_loads = {
        path: load_id for path, load_id in load_ids.items() if not table.has(load_id)
    }
    if not new_loads:
        return {"new_files": 0, "added_rows": 0}
    feed = run.screened(
        list(new_loads),
        CLAIM,
        {source_files[path].name: load_id for path, load_id in new_loads.items()},
    )
    claims = run.retained(run.accepted(feed))
    inputs = silver.BronzeInputs(
        claims, run.table("contract_table").read(), run.table("digests").read()
    )
    return {
        "new_files": len(new_loads),
        "added_rows": silver.load_silver_files(
            inputs, table, run.at, new_loads.values()
        ),
    }


def _run_silver_deduplicated(run: RunContext) -> JobMetrics:
    """Insert one transaction per new key and quarantine transactions without an ID."""
    quarantine = run.quarantine("silver_transaction")
    return {
        "added_rows": silver.load_silver_deduplicated(
            run.deliveries(), run.table("silver"), quarantine, run.at
        )
    }


def _run_silver_upsert(run: RunContext) -> JobMetrics:
    """Upsert restated and new transactions into silver."""
    return {
        "written_keys": silver.upsert_silver(
            run.deliveries(), run.table("silver"), run.at
        )
    }


def _run_silver_replay(run: RunContext) -> JobMetrics:
    """Replay deliveries in order up to the run date, skipping those already loaded."""
    return {
        "deliveries": len(
            silver.replay_deliveries(
                run.deliveries(), run.table("silver"), run.time.date()
            )
        )
    }


def _run_backfill_digests(run: RunContext) -> JobMetrics:
    """Backfill digests that were missing when the silver rows were loaded."""
    claims = run.table("claim_table").read()
    stored_digests = run.table("digests").read()
    return {
        "filled_rows": repairs.backfill_digests(
            run.table("silver"), claims, stored_digests
        )
    }


def _run_remove_superseded(run: RunContext) -> JobMetrics:
    """Delete silver rows without a contract whose claim was later redelivered with one."""
    return {"deleted_rows": repairs.remove_superseded(run.table("silver"))}


def _run_purge(run: RunContext) -> JobMetrics:
    """Delete the claims that are past their retention period from the claim, digest and silver tables."""
    tables = retention.PurgeTargets(
        *map(run.table, ("claim_table", "digests", "silver"))
    )
    purged_count = retention.purge_expired(
        tables, run.table("purge_record"), run.settings.purge_cutoff(run.time)
    )
    return {
        "purged_numbers": purged_count,
        "files_to_erase": sum(len(table.unused_files()) for table in tables),
    }


def _run_compact_digests(run: RunContext) -> JobMetrics:
    """Compact small files in the digest table."""
    return compaction.compact(
        run.table("digests"), run.settings.target_file_bytes
    )._asdict()


def _run_compact_silver(run: RunContext) -> JobMetrics:
    """Merge small upserts into the silver table's base files and compact its small files."""
    return compaction.compact(
        run.table("silver"), run.settings.target_file_bytes
    )._asdict()


def _run_gold(run: RunContext) -> None:
    """Publish silver under the run date, overwriting the entire gold directory."""
    gold.publish(run.table("silver").read(), run.settings.path("gold"), run.time.date())


def _run_verify_gold(run: RunContext) -> None:
    """Reconcile gold with silver and raise if any rows differ."""
    gold_df = gold.read_gold(run.spark, run.settings.path("gold"))
    if mismatch_count := gold.find_row_differences(
        run.table("silver").read(), gold_df
    ).count():
        raise RuntimeError(f"gold and silver differ in {mismatch_count} distinct rows")


def _run_gold_snapshot(run: RunContext) -> None:
    """Publish a snapshot of silver for the run date, keeping earlier snapshots."""
    gold.publish_snapshot(
        run.table("silver").read(), run.settings.path("gold_snapshots"), run.time.date()
    )


def _run_gold_by_month(run: RunContext) -> None:
    """Refresh the loss-month partitions that have new rows."""
    gold.refresh_loss_months(
        run.table("silver").read(),
        run.settings.path("gold_by_month"),
        run.time.date(),
        run.since,
    )


JOBS: dict[str, Callable[[RunContext], JobMetrics | None]] = {
    "digests": _run_digests,
    "silver": _run_silver,
    "gold": _run_gold,
    "screen": _run_validation,
    "bronze": _run_bronze,
    "typed_claims": _run_typed_claims,
    "digest_requests": _run_digest_requests,
    "digest_responses": _run_digest_responses,
    "silver_incremental": _run_silver_incremental,
    "silver_deduplicated": _run_silver_deduplicated,
    "silver_upsert": _run_silver_upsert,
    "silver_replay": _run_silver_replay,
    "backfill_digests": _run_backfill_digests,
    "remove_superseded": _run_remove_superseded,
    "purge": _run_purge,
    "compact_digests": _run_compact_digests,
    "compact_silver": _run_compact_silver,
    "verify_gold": _run_verify_gold,
    "gold_snapshot": _run_gold_snapshot,
    "gold_by_month": _run_gold_by_month,
}


def run_jobs(
    spark: SparkSession,
    settings: Settings,
    names: Sequence[str],
    run_time: datetime,
    since: datetime | None = None,
) -> dict[str, JobMetrics]:
    """Run the named jobs in order and return metrics for each job that ran. Raise on the first failure.

    If `settings.progress` is set, each finished job writes a marker there, and a rerun with the same `run_time`
    resumes at the first unfinished job. `since` is the watermark from which `gold_by_month` treats rows as new.
    """
    if unknown_jobs := [name for name in names if name not in JOBS]:
        raise ValueError(f"unknown jobs {unknown_jobs}; there are {list(JOBS)}")
    run = RunContext(spark, settings, as_utc(run_time), names, since)
    progress_fs = (
        HadoopFileSystem(spark, settings.progress) if settings.progress else None
    )
    metrics: dict[str, JobMetrics] = {}
    with scratch_scope():
        for name in names:
            marker_path = f"{settings.progress}/{run.name}/{name}.json"
            if progress_fs and progress_fs.exists(marker_path):
                log.info("%s: finished earlier", name)
            else:
                metrics[name] = JOBS[name](run) or {}
                log.info("%s: finished %s", name, metrics[name])
                if progress_fs:
                    progress_fs.publish_text(marker_path, json.dumps(metrics[name]))
            run.finished.add(name)
    return metrics
