"""End-to-end tests from synthetic source files to gold, through the library API and the CLI."""

import json
from dataclasses import asdict, replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimstrata.cli import main
from claimstrata.jobs.gold import read_gold
from claimstrata.jobs.run import FILES_TO_GOLD_JOBS, JOBS, run_jobs
from claimstrata.reports import REPORTS
from claimstrata.settings import Settings
from claimstrata.sources.stored import StoredTable
from claimstrata.streaming.run import STREAMS
from tests import plain
from tests.comparing import assert_same_rows
from tests.crashing import Crash, crash_at_commit
from tests.measuring import LARGE_SCALE_CONF, measure_text_lines_read
from tests.samples import (
    CLAIM_HEADER,
    CLAIM_LINE,
    CONTRACT_HEADER,
    NOW,
    make_df,
    write_text_folder,
)

DATES = ("2021-02-01", "2021-03-05 08:15:00", NOW)
EXPECTED_GOLD_ROWS = [
    (
        "Europe 3",
        10,
        "1",
        "Corporate",
        "COINSURANCE",
        10.5,
        *DATES,
        plain.md4("CL_1"),
        2025,
        2,
        3,
    ),
    ("Europe 3", 10, None, "Corporate", None, 10.5, *DATES, None, 2025, 2, 3),
]


@pytest.fixture
def settings(tmp_path):
    claims = [CLAIM_HEADER, CLAIM_LINE, CLAIM_LINE.replace("CL_1", ""), "cut,off"]
    contracts = [CONTRACT_HEADER, "K3,10,,01.01.2021,31.12.2021,01.12.2020 09:00"]
    tables = {
        "claim_table": "bronze_claim",
        "contract_table": "bronze_contract",
        "digests": "bronze_nse_id",
        "responses": "digest_responses",
        "silver": "silver_transaction",
        "typed_claims": "typed_claim",
        "purge_record": "purged_claim",
    }
    folders = (
        "gold",
        "gold_snapshots",
        "gold_by_month",
        "quarantine",
        "progress",
        "screened",
        "streams",
    )
    return Settings(
        claim_files=write_text_folder(tmp_path / "claims", a=claims),
        contract_files=write_text_folder(tmp_path / "contracts", a=contracts),
        retention_years=10,
        **{
            setting: str(tmp_path / f"{name}.parquet")
            for setting, name in tables.items()
        },
        **{name: str(tmp_path / name) for name in folders},
    )


@pytest.fixture
def command(spark, settings, tmp_path, capsys):
    """Provide a function that runs the CLI and returns its exit code and stdout."""
    settings_file = tmp_path / "settings.toml"
    settings_file.write_text(
        "".join(
            f"{name} = {json.dumps(value)}\n"
            for name, value in asdict(settings).items()
            if value
        )
    )

    def run(*arguments):
        settings_args = (
            ["--settings", settings_file]
            if arguments[0] in ("run", "stream", "import")
            else []
        )
        return (
            main([*map(str, arguments), *map(str, settings_args)], spark),
            capsys.readouterr().out,
        )

    return run


# Commit order: claim quarantine, digests, digest progress, contract quarantine, silver, silver progress, gold progress.
@pytest.mark.parametrize(("commit", "first_open_job"), [(2, 0), (5, 1), (6, 1), (7, 2)])
def test_crashed_run_resumes_from_first_incomplete_job(
    spark, settings, commit, first_open_job
):
    with crash_at_commit(commit), pytest.raises(Crash):
        run_jobs(spark, settings, FILES_TO_GOLD_JOBS, NOW)
    assert (
        tuple(run_jobs(spark, settings, FILES_TO_GOLD_JOBS, NOW))
        == FILES_TO_GOLD_JOBS[first_open_job:]
    )
    assert_same_rows(read_gold(spark, settings.gold), EXPECTED_GOLD_ROWS)
    assert_same_rows(
        StoredTable(spark, f"{settings.quarantine}/bronze_claim").read(),
        [("a", "malformed", "cut,off")],
    )


@pytest.mark.parametrize("with_quarantine", [False, True])
def test_source_files_are_read_once_even_with_large_target_tables(
    spark, configure, settings, with_quarantine
):
    run_jobs(spark, settings, ["digests", "silver"], NOW)
    for path, key in (
        (settings.digests, "claim_id"),
        (settings.silver, "source_system_id"),
    ):
        copies = spark.read.parquet(path).withColumn(
            key, F.explode(F.sequence(F.lit(1), F.lit(20_000)))
        )
        StoredTable(spark, path).append(
            copies.withColumn(key, F.md5(F.col(key).cast("string")))
        )
    lines = [CLAIM_LINE.replace("CL_1", f"CL_{number}") for number in range(1000)]
    write_text_folder(Path(settings.claim_files), a=[CLAIM_HEADER, *lines])
    write_text_folder(
        Path(settings.contract_files),
        a=[CONTRACT_HEADER, *(f"K3,{number},,,," for number in range(300))],
    )
    configure(LARGE_SCALE_CONF | {"spark.claimstrata.filter.minTableBytes": "0"})
    settings = replace(
        settings, quarantine=settings.quarantine if with_quarantine else None
    )
    for job, lines_in_files in (("digests", 1000), ("silver", 1300)):
        lines_read = measure_text_lines_read(
            spark, partial(run_jobs, spark, settings, [job], NOW + timedelta(days=1))
        )
        assert lines_in_files <= lines_read < lines_in_files + 10


def swapped(line):
    first, second, *rest = line.split(",")
    return ",".join([second, first, *rest])


@pytest.mark.parametrize(("by_position", "number"), [(False, "1"), (True, "")])
def test_reordered_header_is_reported_when_mapping_by_name_or_position(
    spark, settings, caplog, by_position, number
):
    write_text_folder(
        Path(settings.claim_files),
        a=[swapped(CLAIM_HEADER), swapped(CLAIM_LINE), "cut,off"],
    )
    run_jobs(
        spark, replace(settings, by_position=by_position), ["digests", "silver"], NOW
    )
    assert_same_rows(
        spark.read.parquet(settings.silver).select("source_system_id"), [(number,)]
    )
    header_mismatches = spark.read.parquet(
        f"{settings.quarantine}/bronze_claim_headers"
    )
    assert_same_rows(header_mismatches, [("a", swapped(CLAIM_HEADER), "")])
    assert "differ from the declared header" in caplog.text


@pytest.mark.parametrize("with_quarantine", [False, True])
def test_digest_job_requires_only_claim_id_column(spark, settings, with_quarantine):
    write_text_folder(
        Path(settings.claim_files), a=["Claim_Id", "CL_1", '"RX,2"', "CL_1"]
    )
    run_jobs(
        spark,
        replace(settings, quarantine=settings.quarantine if with_quarantine else None),
        ["digests"],
        NOW,
    )
    assert_same_rows(
        spark.read.parquet(settings.digests).select("claim_id"), [("CL_1",), ("RX,2",)]
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_incremental_load_ingests_each_file_exactly_once(spark, settings, commit):
    def load(day):
        return run_jobs(
            spark, settings, ["silver_incremental"], NOW + timedelta(days=day)
        )["silver_incremental"]

    StoredTable(spark, settings.contract_table).append(
        make_df(spark, "bronze_contract", [{}])
    )
    StoredTable(spark, settings.digests).append(make_df(spark, "bronze_nse_id", [{}]))
    with crash_at_commit(commit), pytest.raises(Crash):
        load(0)
    write_text_folder(
        Path(settings.claim_files), **{"ids [only]": ["CLAIM_ID", "CL_7"]}
    )
    assert load(0) == {"new_files": 2, "added_rows": 2}
    assert measure_text_lines_read(spark, lambda: load(1)) == 0
    lines = [CLAIM_HEADER, CLAIM_LINE, CLAIM_LINE.replace("CL_1", "CL_2")]
    write_text_folder(Path(settings.claim_files), b=list(map(swapped, lines)))
    assert load(2) == {"new_files": 1, "added_rows": 1}

    silver = spark.read.parquet(settings.silver).select("source_system_id", "nse_id")
    assert_same_rows(silver, [("1", "d1"), (None, None), ("2", None)])
    quarantined_rows = [
        ("a", "malformed", "cut,off"),
        ("ids [only]", "incomplete_header", "CL_7"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{settings.quarantine}/bronze_claim"), quarantined_rows
    )


def test_subsequent_loads_do_not_reingest_purged_claims(spark, settings):
    load_jobs = [
        "bronze",
        "typed_claims",
        "digests",
        "silver",
        "silver_incremental",
        "silver_upsert",
    ]
    run_jobs(spark, settings, ["bronze", "digests", "silver"], NOW)
    assert (
        run_jobs(spark, replace(settings, retention_years=3), ["purge"], NOW)["purge"][
            "purged_numbers"
        ]
        == 1
    )
    run_jobs(spark, settings, load_jobs, NOW + timedelta(days=1))
    for path in (settings.claim_table, settings.typed_claims, settings.digests):
        assert spark.read.parquet(path).filter("claim_id is not null").count() == 0
    assert (
        spark.read.parquet(settings.silver)
        .filter("source_system_id is not null")
        .count()
        == 0
    )


def test_silver_job_requires_digest_table(spark, settings):
    with pytest.raises(FileNotFoundError):
        run_jobs(spark, settings, ["silver"], NOW)


def test_malformed_line_fails_job_without_quarantine(spark, settings):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_jobs(spark, replace(settings, quarantine=None), ["digests"], NOW)
    assert not StoredTable(spark, settings.digests).exists


def test_run_fails_while_malformed_ratio_exceeds_threshold(spark, settings):
    for _ in range(2):
        with pytest.raises(ValueError, match="1 of 3 lines are malformed"):
            run_jobs(
                spark, replace(settings, max_malformed_share=0.3), ["digests"], NOW
            )
    assert (
        run_jobs(spark, replace(settings, max_malformed_share=0.4), ["digests"], NOW)[
            "digests"
        ]["added_ids"]
        == 1
    )


def test_claims_with_null_ids_load_to_gold_without_digest_table(
    spark, settings, tmp_path
):
    claim_files = write_text_folder(
        tmp_path / "no ids", a=[CLAIM_HEADER, CLAIM_LINE.replace("CL_1", "")]
    )
    run_jobs(spark, replace(settings, claim_files=claim_files), FILES_TO_GOLD_JOBS, NOW)
    assert not StoredTable(spark, settings.digests).exists
    assert_same_rows(read_gold(spark, settings.gold), EXPECTED_GOLD_ROWS[1:])


def test_invalid_settings_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "settings.toml").write_text('silverr = "x"')
    invalid_calls = {
        "silverr": lambda: Settings.from_file(str(tmp_path / "settings.toml")),
        "MD6": lambda: Settings(digest_algorithm="MD6"),
        "multi_line": lambda: Settings(multi_line=True, quarantine="x"),
        "platinum": lambda: run_jobs(spark, Settings(), ["platinum"], NOW),
        "setting 'silver'": lambda: run_jobs(spark, Settings(), ["gold"], NOW),
    }
    for error_pattern, invalid_call in invalid_calls.items():
        with pytest.raises(ValueError, match=error_pattern):
            invalid_call()


def test_all_jobs_run_and_reports_read_their_output(spark, settings, tmp_path):
    metrics = run_jobs(
        spark, settings, ["screen", "bronze", *FILES_TO_GOLD_JOBS, "verify_gold"], NOW
    )
    assert metrics["screen"] == {
        "bronze_claim_rejects": 2,
        "bronze_contract_rejects": 0,
    }
    assert metrics["bronze"] == {"claim_rows": 2, "contract_rows": 1}

    more_claims = write_text_folder(
        tmp_path / "more",
        a=[CLAIM_HEADER, CLAIM_LINE, CLAIM_LINE.replace("CL_1", "CL_9")],
    )
    # Stub the digest service with a local file.
    service_dir = write_text_folder(tmp_path / "service", CL_9=['{"Digest":"d9"}'])
    settings = replace(
        settings,
        claim_files=more_claims,
        digest_service=f"file://{service_dir}/{{claim_id}}",
    )
    later_metrics = run_jobs(
        spark,
        settings,
        [name for name in JOBS if name not in (*metrics, "silver_incremental")],
        NOW,
    )
    assert later_metrics["digest_requests"] == {"calls": 1}
    assert later_metrics["digest_responses"] == {"added_ids": 1}
    assert later_metrics["silver_replay"] == {"deliveries": 1}
    assert later_metrics["compact_digests"] == {"files_before": 2, "files_after": 1}
    assert [
        spark.read.parquet(path).count()
        for path in (settings.gold_snapshots, settings.gold_by_month)
    ] == [3, 3]
    assert_same_rows(
        REPORTS["silver_merge_dry_run"](spark, str(tmp_path)), [(10, 0, 0, 1, 0)]
    )
    with pytest.raises(RuntimeError, match="differ in 1 "):
        run_jobs(spark, settings, ["verify_gold"], NOW + timedelta(days=1))


def test_cli_runs_jobs_previews_and_reports(spark, settings, command, tmp_path):
    exit_code, output = command("run", "--run-time", "2025-02-03T07:00+01:00")
    assert (exit_code, json.loads(output)["digests"]) == (
        0,
        {"distinct_ids": 1, "stored_ids": 0, "added_ids": 1},
    )
    assert_same_rows(read_gold(spark, settings.gold), EXPECTED_GOLD_ROWS)
    for path, row_count in (
        (settings.digests, 1),
        (settings.silver, 2),
        (settings.gold, 2),
    ):
        exit_code, output = command("show", path)
        assert (
            exit_code == 0
            and plain.md4("CL_1") in output
            and output.endswith(f"{row_count} rows in all\n")
        )

    output_path = tmp_path / "saved"
    parameter = "valuation_date=2021-06-30"
    assert (
        command(
            "report",
            "loss_development_triangle",
            tmp_path,
            parameter,
            "--save",
            output_path,
        )[0]
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(output_path)).select("development", "transactions"),
        [(0, 2), (1, 0)],
    )
    assert command("unused", settings.silver) == (0, "")


def test_cli_runs_stream(spark, settings, command):
    assert command("stream", "claim_files") == (0, "")
    assert (
        StoredTable(spark, f"{settings.streams}/claim_files/claims").read().count() == 2
    )


def test_cli_returns_nonzero_exit_code_on_failure(command, tmp_path):
    assert command("run", "silver") == command("show", tmp_path / "nothing") == (1, "")


def test_external_table_is_imported_only_once(spark, settings, command, tmp_path):
    digests = make_df(spark, "bronze_nse_id", [{}])
    silver = make_df(spark, "silver_transaction", [{}, {}])
    digests.withColumnsRenamed(
        {"digest_type": "type", "digest_key": "key"}
    ).write.parquet(str(tmp_path / "d"))
    silver_with_int_id = silver.withColumn("contract_source_system_id", F.lit(10))
    silver_with_int_id.toDF(*map(str.upper, silver.columns)).write.orc(
        str(tmp_path / "s")
    )

    assert command("import", "silver", tmp_path / "d")[0] == 1
    assert command("import", "digests", tmp_path / "d")[0] == 0
    assert [
        command("import", "silver", tmp_path / "s", "--format", "orc")[0]
        for _ in range(2)
    ] == [0, 1]
    for path, expected in ((settings.digests, digests), (settings.silver, silver)):
        assert StoredTable(spark, path).read().dtypes == expected.dtypes
        assert_same_rows(StoredTable(spark, path).read(), expected)


@pytest.mark.parametrize(
    ("name", "entries"), [("run", JOBS), ("stream", STREAMS), ("report", REPORTS)]
)
def test_cli_help_describes_every_job_stream_and_report(capsys, name, entries):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    output = capsys.readouterr().out
    assert all(
        f"{key}\n    {entry.__doc__[:20]}" in output for key, entry in entries.items()
    )
