"""Tests that the README and example settings stay in sync with the code."""

import re
from dataclasses import asdict
from pathlib import Path

from claimstrata.jobs.run import JOBS
from claimstrata.reports import REPORTS
from claimstrata.settings import Settings
from claimstrata.streaming.run import STREAMS

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job_stream_and_report():
    assert [
        name for name in (*JOBS, *STREAMS, *REPORTS) if f"`{name}`" not in README
    ] == []


def test_readme_python_example_runs(spark, small_dir, capsys):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": small_dir})
    assert "claim_value" in capsys.readouterr().out


def test_example_settings_define_every_path():
    assert (
        None
        not in asdict(Settings.from_file(str(ROOT / "settings.example.toml"))).values()
    )
