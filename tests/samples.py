"""Small test tables. All rows are synthetic, and invalid values are intentional."""

from __future__ import annotations

import inspect
import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

NOW = datetime(2025, 2, 3, 6, tzinfo=UTC)
EARLIER = datetime(2024, 1, 2, 3, tzinfo=UTC)
JANUARY, APRIL, JULY, OCTOBER = (date(2024, month, 5) for month in (1, 4, 7, 10))

CLAIM_HEADER = "SOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRACT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE"
CLAIM_LINE = "CS,CL_1,K3,10,2,01.02.2021,10.5,05.03.2021 08:15"
CONTRACT_HEADER = "SOURCE_SYSTEM,CONTRACT_ID,CONTRACT_TYPE,INSURED_PERIOD_FROM,INSURED_PERIOD_TO,CREATION_DATE"

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DAY = pa.date32()
_TIME = pa.timestamp("us", "UTC")
_LINE_COLUMNS = {
    "file_name": (_TEXT, "a.txt"),
    "line_no": (_LONG, 1),
    "line_text": (_TEXT, ""),
}

# Each table's columns, mapped to their (data type, default value).
COLUMNS = {
    "bronze_claim": {
        "source_system": (_TEXT, "CS"),
        "claim_id": (_TEXT, "CL_1"),
        "contract_source_system": (_TEXT, "K3"),
        "contract_id": (_LONG, 10),
        "claim_type": (_LONG, 2),
        "date_of_loss": (_TEXT, "01.02.2021"),
        "amount": (pa.decimal128(16, 5), Decimal(10)),
        "creation_date": (_TEXT, "05.03.2021 08:15"),
        "delivered_on": (_DAY, JANUARY),
    },
    "bronze_contract": {
        "source_system": (_TEXT, "K3"),
        "contract_id": (_LONG, 10),
        "contract_type": (_TEXT, "Direct"),
        "insured_period_from": (_TEXT, "01.01.2021"),
        "insured_period_to": (_TEXT, "31.12.2021"),
        "creation_date": (_TEXT, "01.12.2020 09:00"),
        "delivered_on": (_DAY, JANUARY),
    },
    "bronze_nse_id": {
        "claim_id": (_TEXT, "CL_1"),
        "digest": (_TEXT, "d1"),
        "digest_enc": (_TEXT, "hex"),
        "digest_type": (_TEXT, "MD4"),
        "digest_key": (_TEXT, ""),
        "stored_timestamp": (_TIME, EARLIER),
        "processed_date": (_TIME, EARLIER),
    },
    "digest_responses": {
        "request_id": (_LONG, 1),
        "claim_id": (_TEXT, "CL_1"),
        "attempt": (_INT, 1),
        "http_status": (_INT, 200),
        "response_body": (
            _TEXT,
            '{"Digest":"d1","DigestEnc":"hex","Type":"MD4","Key":""}',
        ),
        "stored_timestamp": (_TEXT, "2024-01-02T03:00:00"),
    },
    "silver_transaction": {
        "contract_source_system": (_TEXT, "Europe 3"),
        "contract_source_system_id": (_LONG, 10),
        "source_system_id": (_TEXT, "1"),
        "transaction_type": (_TEXT, "Corporate"),
        "transaction_direction": (_TEXT, "COINSURANCE"),
        "conformed_value": (pa.float64(), 10.0),
        "business_date": (_TEXT, "2021-02-01"),
        "creation_date": (_TEXT, "2021-03-05 08:15:00"),
        "system_timestamp": (_TIME, EARLIER),
        "nse_id": (_TEXT, "d1"),
    },
    "claim_lines": _LINE_COLUMNS,
    "contract_lines": _LINE_COLUMNS,
    "daily_claim_lines": _LINE_COLUMNS,
    "contract_terms": {
        "terms_id": (_LONG, 1),
        "contract_id": (_LONG, 10),
        "cover_year": (_INT, 2021),
        "agreed_on": (_DAY, JANUARY),
        "premium": (pa.decimal128(16, 5), Decimal(100)),
    },
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = COLUMNS[name]
    assert all(row.keys() <= columns.keys() for row in rows)
    arrays = {
        col: pa.array([row.get(col, default) for row in rows], dtype)
        for col, (dtype, default) in columns.items()
    }
    return pa.table(arrays)


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for the named table, using default values for any columns a row omits."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet, empty unless rows are given, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_run_time_kwargs(report: Callable) -> dict[str, datetime]:
    """Return kwargs that pin `run_time` to the value in the report's SQL, if the report accepts it."""
    return (
        {"run_time": NOW} if "run_time" in inspect.signature(report).parameters else {}
    )


def write_text_folder(folder: Path, **files: list[str]) -> str:
    """Write the given lines to each file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def _edge_case_values() -> dict[str, dict[str, list]]:
    """Return a small value pool per column so that random rows contain key collisions, ties and invalid values."""
    ids = [
        f"{prefix}{number}" for prefix in ("CL_", "RX_", "U") for number in range(1, 40)
    ]
    ids += [
        None,
        None,
        "",
        "PENDING",
        "N_A",
        "1",
        "cl_1",
        "RX_CL1",
        " CL_1",
        "CL_01",
        "CL_1 ",
        'CL_"2"',
        "CL_2,a",
    ]
    ids += [
        "CL_3é",
        "CL_3é",
        "￮",
        "\U0001f600",
        "CL_4\nx",
        "CL_5\r\ny\r",
        "CL_6\\",
        "CL_7" + "x" * 300,
    ]
    systems = ["K3", "K3", "K3", "K3", "K4", "k3", " K3", "K Ö", "", None]
    contract_ids = [10, 10, 10, 11, 12, 100, 101, 1, 0, -10, 2**40, None]
    dates = [f"{day:02d}.02.2021" for day in range(1, 12)] + [
        "31.12.2020",
        "01.04.2022",
        "29.02.2024",
        "31.12.2024",
    ]
    dates += [
        "01.01.0001",
        "10.10.1582",
        "31.12.9999",
        "29.02.2021",
        "01.01.0000",
        "1.2.2021",
        "01.02.2021 ",
        "",
        None,
    ]
    times = [
        f"{day:02d}.{month:02d}.2024 02:30"
        for day in (1, 5, 6, 31)
        for month in (1, 3, 4, 7)
    ]
    times += [
        "05.02.2021 00:00",
        "06.12.2023 02:30",
        "01.01.0001 00:00",
        "05.03.2021 24:00",
        "05.03.2021",
        "",
        None,
    ]
    times += ["2024-03-05T08:15:59", " 5.3.2024 08:15:00", "2023-02-29 08:15"]
    amounts = [
        Decimal(text)
        for text in ("10", "10", "20.5", "0", "-3", "0.00001", "99999999999.99999")
    ] + [None]
    delivery_dates = [
        JANUARY,
        APRIL,
        JANUARY + timedelta(days=100),
        JANUARY + timedelta(days=101),
        JULY,
        OCTOBER,
    ]
    load_times = [
        EARLIER,
        datetime(2024, 6, 30, 23, 59, 59, 999999, UTC),
        datetime(2024, 7, 1, tzinfo=UTC),
    ] * 12
    load_times += [datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 2, 4, tzinfo=UTC)]
    conformed_values = [
        10.0,
        10.0,
        20.5,
        0.0,
        -60000.0,
        50000.0,
        1e6,
        0.000005,
        -1.000005,
        4e-6,
        1e11,
        None,
    ]
    conformed_values += [float("nan"), float("inf"), float("-inf")]
    iso_dates = [f"2021-02-{day:02d}" for day in range(1, 6)] + [
        "2022-01-31",
        "2022-02-01",
        "2023-05-05",
        "2024-07-01",
    ]
    iso_dates += [
        "2024-12-31",
        "0001-01-01",
        "9999-12-31",
        "2021-02-29",
        "2021-2-1",
        " 2021-02-01",
        "",
        None,
    ]
    iso_times = [
        f"{day} 02:30:00"
        for day in (
            "2021-03-28",
            "2022-02-01",
            "2023-10-01",
            "2024-07-01",
            "2024-12-31",
        )
    ]
    iso_times += [
        "2025-01-01 00:00:00",
        "2021-03-05 24:00:00",
        "2021-03-05T08:15:00",
        None,
    ]
    bodies = [
        '{"Digest":"a","DigestEnc":"h\\u0065x","Type":"MD4","Key":""}',
        '{\n "Digest": "b"\n}',
        '{"Digest":""}',
    ]
    bodies += [
        '{"Digest":"x","Digest":"c","Key":7}',
        '{"Digest":"x","Digest":null}',
        '{"Digest":12}',
        '{"digest":"x"}',
    ]
    bodies += [
        '{"In":{"Digest":"x"}}',
        '{"Digest":"x"',
        '{"Digest":"x"} more',
        '[{"Digest":"x"}]',
        "null",
        "",
        None,
    ]
    instants = ["2024-01-02T03:00:00", "2024-01-02T03:00:00Z"]
    instants += ["2024-01-02T04:59:59.5+02:00", "2024-01-02T02:45:00-00:30"]
    instants += [
        "2024-01-02T03:00:00.000001",
        "2024-01-02T03:00:00.1234567",
        "2024-02-30T03:00:00",
        "soon",
        None,
    ]
    return {
        "bronze_claim": {
            "source_system": ["CS", "CS", "CS", "cs", "", None],
            "claim_id": ids,
            "contract_source_system": systems,
            "contract_id": [*contract_ids, 13, 110, 77],
            "claim_type": [1, 2, 2, 99, None],
            "date_of_loss": dates,
            "amount": amounts,
            "creation_date": times,
            "delivered_on": delivery_dates,
        },
        "bronze_contract": {
            "source_system": [*systems, "k ö"],
            "contract_id": contract_ids,
            "contract_type": ["Direct", "Pool", "", None],
            "insured_period_from": dates,
            "insured_period_to": dates,
            "creation_date": times,
            "delivered_on": delivery_dates,
        },
        "bronze_nse_id": {
            "claim_id": [claim_id for claim_id in ids if claim_id is not None]
            + ["gone"],
            "digest": [
                "a" * 32,
                "A" * 32,
                "a" * 32 + "\n",
                "",
                *(f"{number:032x}" for number in range(60)),
            ],
            "digest_enc": ["hex", "hex", "HEX", None],
            "digest_type": ["MD4", "MD4", None],
            "processed_date": [EARLIER, EARLIER - timedelta(microseconds=1), NOW],
        },
        "digest_responses": {
            "claim_id": ids,
            "http_status": [200, 200, 200, 200, 429, None],
            "response_body": bodies,
            "stored_timestamp": instants,
        },
        "silver_transaction": {
            "contract_source_system_id": [*contract_ids, None, None],
            "source_system_id": [
                *map(str, range(30)),
                "01",
                "1 ",
                "2,a",
                '"2"',
                "3é",
                " CL_1",
                "",
                None,
            ],
            "transaction_type": ["Private", "Corporate", "Unknown"],
            "transaction_direction": ["COINSURANCE", "REINSURANCE", "", None],
            "conformed_value": conformed_values,
            "business_date": iso_dates,
            "creation_date": iso_times,
            "system_timestamp": load_times,
            "nse_id": ["d1", "", None, None],
        },
        "contract_terms": {
            "contract_id": [*contract_ids, 77],
            "cover_year": [2020, 2021, 2022, None],
            "agreed_on": delivery_dates,
            "premium": amounts,
        },
    }


def _make_edge_case_lines(
    rng: random.Random, header: str, type_codes: str
) -> list[dict]:
    values_by_type = {
        "t": [
            "CS",
            "K3",
            "K3",
            "K3",
            "CL_1",
            '"RX_2"',
            '"a,b"',
            '"say ""hi"""',
            " x ",
            "損",
            "",
            '""',
            "a\\",
        ],
        "i": [
            "10",
            "10",
            "10",
            '"2"',
            "+1",
            "-007",
            str(2**31),
            str(2**63),
            "1.0",
            " 1",
            "١",
            "",
        ],
        "d": [
            "01.02.2021",
            '"31.12.9999"',
            "01.01.0001",
            "31.02.2021",
            "2021-02-01",
            "",
        ],
        "a": [
            "10",
            "1.000005",
            "-1.000005",
            "99999999999.999994",
            "99999999999.999995",
            '"1,5"',
            "1.",
            "1e3",
            "",
        ],
        "m": [
            "28.03.2021 02:30",
            '"05.03.2021 23:59"',
            "05.03.2021 24:00",
            "05.03.2021",
            "",
        ],
    }
    templates = ["{}"] * 12 + [
        "{},extra",
        '{}"',
        '"{}',
        'a"b{}',
        "",
        " ",
        "a;b;c",
        header,
    ]
    rows = []
    for file_name, row_count in {
        "a.txt": 60,
        "b c+ü%41.txt": 25,
        "one.txt": 1,
        "header-only.txt": 0,
    }.items():
        lines = [
            ",".join(rng.choice(values_by_type[code]) for code in type_codes)
            for _ in range(row_count)
        ]
        lines = [rng.choice(["", "\ufeff"]) + header] + [
            rng.choice(templates).format(line) for line in lines
        ]
        rows += [
            {"file_name": file_name, "line_no": i, "line_text": line}
            for i, line in enumerate(lines, start=1)
        ]
    headerless_rows = [
        row for row in rows if row["file_name"] == "a.txt" and row["line_no"] > 50
    ]
    rows += [row | {"file_name": "_no/header.gz"} for row in headerless_rows]
    rng.shuffle(rows)
    return rows


def _make_edge_case_header_lines(rng: random.Random) -> list[dict]:
    column_names = CLAIM_HEADER.split(",")
    type_codes_by_header = {
        ",".join(f'"{name.lower()}"' for name in reversed(column_names)): "madiittt",
        f"NOTE,{CLAIM_HEADER},,NOTE": "ttttiidamtt",
        f"{CLAIM_HEADER},Amount": "tttiidama",
        CLAIM_HEADER.replace("CLAIM_ID", " CLAIM_ID"): "tttiidam",
        f'"{CLAIM_HEADER}': "tttiidam",
        "claim_id": "t",
    }
    batches = (
        _make_edge_case_lines(rng, header, type_codes)
        for header, type_codes in type_codes_by_header.items()
    )
    return [
        row | {"file_name": "x" * i + row["file_name"]}
        for i, rows in enumerate(batches)
        for row in rows
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, including nulls, duplicates, restatements, ties and malformed strings."""
    rng = random.Random(seed)
    row_counts = {
        "bronze_claim": 500,
        "bronze_contract": 60,
        "bronze_nse_id": 120,
        "digest_responses": 300,
    }
    tables = {}
    for name, pools in _edge_case_values().items():
        rows = [
            {col: rng.choice(pool) for col, pool in pools.items()}
            for _ in range(row_counts.get(name, 400))
        ]
        for row in rng.sample(rows, len(rows) // 2):
            changed_columns = rng.sample(list(pools)[-4:], rng.randrange(3))
            rows.append(row | {col: rng.choice(pools[col]) for col in changed_columns})
        tables[name] = rows
    tables["bronze_nse_id"] = list(
        {row["claim_id"]: row for row in tables["bronze_nse_id"]}.values()
    )
    tables["digest_responses"] = [
        row | {"request_id": i} for i, row in enumerate(tables["digest_responses"])
    ]
    tables["claim_lines"] = _make_edge_case_lines(rng, CLAIM_HEADER, "tttiidam")
    tables["contract_lines"] = _make_edge_case_lines(rng, CONTRACT_HEADER, "titddm")
    tables["daily_claim_lines"] = _make_edge_case_header_lines(rng)
    tables["contract_terms"] = [
        row | {"terms_id": i} for i, row in enumerate(tables["contract_terms"])
    ]
    return tables
