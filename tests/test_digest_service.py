"""Tests for digest service requests. The service is stubbed, so no network calls are made."""

from unittest.mock import patch
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from claimstrata.jobs.digests import load_responses, request_digests
from claimstrata.plans.digests.responses import get_ids_to_retry
from claimstrata.sources.digest_service import DigestService, http_get
from tests.comparing import assert_same_rows
from tests.samples import NOW, make_df


def unreliable_service():
    """Build a stub that never responds for `down`, throttles `busy` once, and otherwise uses the URL as the digest."""
    requested_urls = set()

    def fake_get(url, _):
        is_first_attempt = url not in requested_urls
        requested_urls.add(url)
        if url.endswith("down"):
            return None, None
        return (
            (429, "later")
            if url.endswith("busy") and is_first_attempt
            else (200, f'{{"Digest":"{url}"}}')
        )

    return DigestService("id={claim_id}", connections=2, pause=0, get=fake_get)


def test_missing_ids_are_requested_until_success_or_retry_limit(spark, table):
    table("digests").append(make_df(spark, "bronze_nse_id", [{}]))
    ids = ("CL_1", "a&b é", "a&b é", "busy", "down", "", None)
    claims = make_df(
        spark, "bronze_claim", [{"claim_id": claim_id} for claim_id in ids]
    )

    assert (
        request_digests(claims, table("digests"), table("calls"), unreliable_service())
        == 6
    )
    calls = [
        ("a&b é", 1, 200),
        ("busy", 1, 429),
        ("busy", 2, 200),
        *(("down", attempt, None) for attempt in (1, 2, 3)),
    ]
    assert table("calls").read().dtypes == make_df(spark, "digest_responses", []).dtypes
    assert_same_rows(
        table("calls").read().select("claim_id", "attempt", "http_status"), calls
    )

    load_responses(table("calls").read(), table("digests"), F.lit(NOW))
    expected_digests = [
        ("CL_1", "d1"),
        ("a&b é", "id=a%26b%20%C3%A9"),
        ("busy", "id=busy"),
    ]
    assert_same_rows(
        table("digests").read().select("claim_id", "digest"), expected_digests
    )

    assert (
        request_digests(claims, table("digests"), table("calls"), unreliable_service())
        == 3
    )
    assert table("calls").read().select("request_id").distinct().count() == 9
    retries = get_ids_to_retry(table("calls").read(), table("digests").read())
    assert_same_rows(
        retries.select("claim_id", "calls", "last_fault"), [("down", 6, "no_answer")]
    )


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (HTTPError("address", 503, "unavailable", None, None), (503, "unavailable")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_instead_of_raising(failure, expected):
    with patch("claimstrata.sources.digest_service.urlopen", side_effect=failure):
        assert http_get("address", 1) == expected


def test_url_template_requires_claim_id_placeholder():
    with pytest.raises(ValueError, match="claim_id"):
        DigestService("id=")
