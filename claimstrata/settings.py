"""Deployment configuration: file paths, table locations and job options."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from pathlib import Path

from claimstrata.jobs.compaction import TARGET_FILE_BYTES
from claimstrata.operators.digests import ALGORITHMS
from claimstrata.sources.digest_service import DigestService


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Paths and options for jobs and streams. Each requires only the paths that it uses.

    Attributes:
        claim_files, contract_files: the CSV feeds, each a file or directory. Batch jobs also accept a list of paths.
        claim_table, contract_table: the full delivery history, with `delivered_on` on each row.
        typed_claims: claim file rows with parsed dates, written by the `typed_claims` job.
        purge_record: the table of purged claim numbers. Loads exclude the rows that it covers.
        digest_service: the URL template of the digest service, with a `{claim_id}` placeholder.
        responses: the table of raw digest service responses.
        digests, silver: the stored tables.
        gold, gold_snapshots, gold_by_month: the published output directories.
        quarantine: the location for malformed lines and invalid rows. If unset, a malformed line fails the job.
        progress: where runs record their completed jobs. If unset, a rerun executes every job again.
        screened: where the `screen` job writes the accepted and rejected lines of each run.
        claim_landing, contract_landing, silver_landing: the landing directories for the streams' Parquet input.
        streams: where each stream stores its checkpoint and its own tables.
        multi_line: whether quoted fields may contain line breaks. Only for feeds read without a quarantine.
        by_position: whether feeds read with a quarantine map fields by declared column order instead of by header.
        retention_years: the number of full calendar years before the run year for which `purge` retains claims.
        max_malformed_share: the fraction of a feed's lines that may be quarantined before the run fails.
        digest_algorithm: MD4, MD5, SHA1 or SHA256.
        service_connections: the number of concurrent requests to the digest service.
        target_file_bytes: the target file size for compaction.
    """

    claim_files: str | list[str] | None = None
    contract_files: str | list[str] | None = None
    claim_table: str | None = None
    contract_table: str | None = None
    typed_claims: str | None = None
    purge_record: str | None = None
    digest_service: str | None = None
    responses: str | None = None
    digests: str | None = None
    silver: str | None = None
    gold: str | None = None
    gold_snapshots: str | None = None
    gold_by_month: str | None = None
    quarantine: str | None = None
    progress: str | None = None
    screened: str | None = None
    claim_landing: str | None = None
    contract_landing: str | None = None
    silver_landing: str | None = None
    streams: str | None = None
    multi_line: bool = False
    by_position: bool = False
    retention_years: int | None = None
    max_malformed_share: float | None = None
    digest_algorithm: str = "MD4"
    service_connections: int = DigestService.connections
    target_file_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self) -> None:
        if self.digest_algorithm not in ALGORITHMS:
            raise ValueError(
                f"unknown digest algorithm {self.digest_algorithm!r}; there are {list(ALGORITHMS)}"
            )
        if self.multi_line and self.quarantine:
            raise ValueError(
                "a quarantine judges files line by line, so it cannot be combined with multi_line"
            )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys match the attribute names."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := values.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"{path} has unknown settings: {sorted(unknown)}")
        return cls(**values)

    def purge_cutoff(self, run_time: datetime) -> datetime:
        """Return the timestamp before which claims are past their retention period."""
        if self.retention_years is None or self.retention_years < 0:
            raise ValueError(
                "this job needs the setting 'retention_years', which must not be negative"
            )
        return datetime(run_time.year - self.retention_years, 1, 1, tzinfo=UTC)

    def path(self, name: str) -> str:
        """Return the path setting `name`, raising `ValueError` if it is not set."""
        if not (value := getattr(self, name)):
            raise ValueError(f"this job needs the setting {name!r}")
        return value
