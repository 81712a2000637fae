"""HTTP client for a digest service, for deployments where digests cannot be computed from the claim ID."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

CALL_SCHEMA = "claim_id string, attempt int, http_status int, response_body string, stored_timestamp string"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return the status and body, or `(None, None)` if there is no response."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status or HTTPStatus.OK, response.read().decode(
                errors="replace"
            )
    except HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class DigestService:
    """Client for a service that returns the JSON digest of one claim ID per GET request.

    Attributes:
        url: URL template with a `{claim_id}` placeholder.
        connections: Number of concurrent tasks, which limits the load on the service.
        attempts: Maximum number of attempts per claim ID.
        timeout: Request timeout in seconds.
        pause: Backoff in seconds before the first retry; doubles with each further retry.
        get: Function that sends one request. Override it to add authentication.
    """

    url: str
    connections: int = 16
    attempts: int = 3
    timeout: float = 10.0
    pause: float = 0.5
    get: Callable[[str, float], tuple[int | None, str | None]] = http_get

    def __post_init__(self) -> None:
        if "{claim_id}" not in self.url:
            raise ValueError(
                "the address of the digest service must contain {claim_id}"
            )

    def ask(self, claim_ids: DataFrame) -> DataFrame:
        """Request digests for the given distinct `claim_id`s and return one row per attempt, including failures.

        Every action on the result sends the requests again.
        """

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [
                        call
                        for claim_id in batch.claim_id
                        for call in self._look_up(claim_id)
                    ]
                )

        return (
            claim_ids.select("claim_id")
            .repartition(self.connections, "claim_id")
            .mapInPandas(fetch_batches, CALL_SCHEMA)
        )

    def _look_up(self, claim_id: str) -> Iterator[tuple]:
        url = self.url.replace("{claim_id}", quote(claim_id, safe=""))
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause * 2 ** (attempt - 2))
            status, body = self.get(url, self.timeout)
            yield claim_id, attempt, status, body, datetime.now(UTC).isoformat()
            if status == HTTPStatus.OK:
                return
