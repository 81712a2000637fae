"""Tests for table declarations, CSV feeds and scratch storage.

The input files are synthetic, and the malformed lines are intentional.
"""

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimstrata.operators.lines import get_malformed_lines, parse_typed_rows
from claimstrata.sources.declarations import (
    CLAIM,
    CONTRACT,
    DIGEST,
    SILVER,
    DeclarationError,
    get_declared_table,
)
from claimstrata.sources.feeds import (
    read_data_lines,
    read_extract,
    read_numbered_lines,
    read_with_inferred_schema,
)
from claimstrata.sources.scratch import materialize, scratch_scope, get_scratch_root
from claimstrata.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.measuring import measure_shuffle_rows_per_task
from tests.samples import CLAIM_HEADER, CLAIM_LINE, make_df, write_text_folder


def build_table_config(type_name, **table_options):
    return {
        "gold": {"x": {"columns": [{"name": "a", "type": type_name}], **table_options}}
    }


@pytest.mark.parametrize(
    ("type_name", "spark_name"),
    [("long", "bigint"), ("integer", "int"), ("short", "smallint"), ("byte", "tinyint")]
    + [
        ("decimal(16, 5)", "decimal(16,5)"),
        ("timestamp_ntz", "timestamp_ntz"),
        ("binary", "binary"),
    ],
)
def test_declared_types_map_to_spark_types(spark, type_name, spark_name):
    schema = get_declared_table("gold_x", build_table_config(type_name)).schema
    assert spark.createDataFrame([], schema).dtypes == [("a", spark_name)]


@pytest.mark.parametrize(
    ("name", "declared", "complaint"),
    [
        ("platinum_claim", None, "unknown layer"),
        ("bronze_policy", None, "unknown table"),
        ("gold_x", build_table_config("decimal"), "unknown type"),
        ("gold_x", build_table_config("array<int>"), "unknown type"),
        ("gold_x", build_table_config("int", primary_key=["b"]), "unknown columns"),
    ],
)
def test_unknown_names_raise_declaration_error(name, declared, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        get_declared_table(name, declared)


@pytest.mark.parametrize(
    "declared", [CLAIM, CONTRACT, DIGEST, SILVER], ids=lambda table: table.name
)
def test_declared_storage_schema_matches_table_schema(spark, small_dir, declared):
    stored_df = read_table(spark, small_dir, declared.name).drop("delivered_on")
    assert (
        spark.createDataFrame([], declared.as_stored.schema).dtypes == stored_df.dtypes
    )


def test_enforce_rejects_nulls_only_in_non_nullable_columns(spark):
    assert (
        len(
            DIGEST.enforce(
                make_df(spark, "bronze_nse_id", [{"digest_key": None}])
            ).collect()
        )
        == 1
    )
    with pytest.raises(Exception, match="bronze_nse_id.digest is declared not null"):
        DIGEST.enforce(make_df(spark, "bronze_nse_id", [{"digest": None}])).collect()


def test_read_extract_casts_numbers_and_preserves_strings(spark, tmp_path):
    path = write_text_folder(
        tmp_path, a=[CLAIM_HEADER, ' CS,"a,""b""",,+10,x,1.2.21,1.000005,""']
    )
    expected = (" CS", 'a,"b"', None, 10, None, "1.2.21", Decimal("1.00001"), None)
    assert_same_rows(read_extract(spark, path, CLAIM), [expected])


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_extract_accepts_extra_and_reordered_columns(spark, tmp_path, multi_line):
    def reverse_and_add_column(line):
        return ",".join([*reversed(line.split(",")), "NOTE"])

    baseline_path = write_text_folder(tmp_path / "usual", a=[CLAIM_HEADER, CLAIM_LINE])
    reordered_path = write_text_folder(
        tmp_path / "other",
        a=[
            "\ufeff" + reverse_and_add_column(CLAIM_HEADER),
            reverse_and_add_column(CLAIM_LINE),
        ],
    )
    assert_same_rows(
        read_extract(spark, reordered_path, CLAIM, multi_line),
        read_extract(spark, baseline_path, CLAIM),
    )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"a": [CLAIM_HEADER, CLAIM_LINE + ",extra"]}, "FAILED_READ_FILE"),
        ({"a": [CLAIM_HEADER, "CS,CL_1"]}, "FAILED_READ_FILE"),
        ({"a": [CLAIM_HEADER + "_UTC", CLAIM_LINE]}, "lacks .*creation_date"),
        (
            {
                "a": [CLAIM_HEADER, CLAIM_LINE],
                "b": [CLAIM_HEADER + ",NOTE", CLAIM_LINE + ","],
            },
            "FAILED_READ_FILE",
        ),
    ],
    ids=["long line", "short line", "missing column", "different headers"],
)
def test_malformed_extract_fails_even_when_selecting_one_column(
    spark, tmp_path, files, complaint
):
    with pytest.raises(Exception, match=complaint):
        read_extract(spark, write_text_folder(tmp_path, **files), CLAIM).select(
            "claim_id"
        ).collect()


def test_schema_is_inferred_for_undeclared_files(spark, tmp_path):
    dtypes = dict(
        read_with_inferred_schema(
            spark, write_text_folder(tmp_path, a=[CLAIM_HEADER, CLAIM_LINE])
        ).dtypes
    )
    assert (dtypes["contract_id"], dtypes["amount"], dtypes["date_of_loss"]) == (
        "int",
        "double",
        "string",
    )


LINES_BY_FILE = {
    "huge.txt": ["head", *(f"line {i}" if i % 7 else "" for i in range(3000))],
    "repeats its header+ü%41.txt": ["head", "head", " ", "head"],
    "starts blank.txt": ["", "head"],
    "only a header.txt": ["head"],
}
NUMBERED_LINES = [
    (name, line_no, text)
    for name, lines in LINES_BY_FILE.items()
    for line_no, text in enumerate(lines, start=1)
]


@pytest.mark.parametrize("split_bytes", ["3000", "1g"])
def test_line_numbers_are_independent_of_input_partitioning(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    path = write_text_folder(tmp_path, **LINES_BY_FILE)
    assert_same_rows(read_numbered_lines(spark, path), NUMBERED_LINES)
    assert_same_rows(
        read_data_lines(spark, path),
        [(name, text) for name, line_no, text in NUMBERED_LINES if line_no > 1],
    )


def test_filter_does_not_affect_header_detection(spark, tmp_path):
    lines = read_data_lines(spark, write_text_folder(tmp_path, **LINES_BY_FILE))
    assert_same_rows(lines.filter("line_text = 'line 1'"), [("huge.txt", "line 1")])


def test_lines_split_into_typed_and_malformed_without_shuffle(spark, tmp_path):
    malformed = [
        "",
        CLAIM_LINE + ",",
        CLAIM_LINE.replace("CL_1", 'C"L'),
        CLAIM_LINE.replace(",", ";"),
    ]
    lines = read_data_lines(
        spark,
        write_text_folder(
            tmp_path, a=["\ufeff" + CLAIM_HEADER, CLAIM_LINE, ",,,x,,x,x,x", *malformed]
        ),
    )
    created_at = datetime(2021, 3, 5, 8, 15, tzinfo=UTC)
    expected = [
        ("a", "CS", "CL_1", "K3", 10, 2, date(2021, 2, 1), Decimal("10.5"), created_at),
        ("a", *[None] * 8),
    ]
    assert_same_rows(parse_typed_rows(lines, CLAIM), expected)
    assert_same_rows(
        get_malformed_lines(lines, CLAIM), [("a", line) for line in malformed]
    )
    assert not any(
        map(
            any,
            measure_shuffle_rows_per_task(
                spark, lambda: parse_typed_rows(lines, CLAIM)
            ),
        )
    )
    assert (
        "Python"
        not in parse_typed_rows(lines, CLAIM)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = materialize(spark.range(3), "before")
    with pytest.raises(KeyError), scratch_scope():
        scoped_dir = get_input_dir(materialize(spark.range(3), "inside"))
        raise KeyError
    assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists() and outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
