"""Tests that each report with equivalent SQL returns the same rows as that SQL on typical, edge-case and empty data."""

from importlib import resources

import pytest

from claimstrata.plans.equivalents import get_equivalent_sql
from claimstrata.reports import REPORTS
from tests.comparing import assert_same_rows, run_sql
from tests.samples import get_run_time_kwargs

SQL_REPORT_NAMES = sorted(
    path.stem for path in resources.files("claimstrata.plans").glob("*/*.sql")
)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_REPORT_NAMES)
def test_report_matches_equivalent_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    report = REPORTS[name]
    expected = run_sql(data_dir, get_equivalent_sql(report))
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(report(spark, data_dir, **get_run_time_kwargs(report)), expected)
