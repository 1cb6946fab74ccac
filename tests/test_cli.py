import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetledger.catalog import all_jobs
from fleetledger.cli import main
from tests.building import at, flight, write_sources

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys() and all(descriptions.values())


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^### (\w+)",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented_jobs) == sorted(all_jobs())


def test_skip_rules_option_disables_cleaning_rule(tmp_path, output):
    source_dir = write_sources(
        tmp_path / "sources",
        {"flights": [flight(1, at(0), at(2)), flight(2, at(1), at(3))]},
    )
    options = [
        "--sources",
        str(source_dir),
        "--skip-rules",
        "drop_overlaps",
        "--parquet",
        output,
    ]
    assert main(["run", "stage_clean_flights", *options]) == 0
    assert sorted(pq.read_table(output)["legid"].to_pylist()) == [1, 2]


def test_unsupported_job_option_is_usage_error(empty_dir, capsys):
    assert (
        main(["run", "calendar_downtime", "--sources", str(empty_dir), "--strict"]) == 2
    )
    assert "calendar_downtime takes no strict" in capsys.readouterr().err


def test_invalid_data_prints_error_and_exits_nonzero(awkward_dir, output, capsys):
    assert (
        main(
            [
                "refresh",
                "--sources",
                str(awkward_dir),
                "--warehouse",
                output,
                "--strict",
            ]
        )
        == 1
    )
    assert main(["query", "reporting", "--warehouse", output]) == 1
    stderr = capsys.readouterr().err
    assert "lack an actual time" in stderr and "no warehouse at" in stderr


def test_error_message_names_missing_sources(tmp_path, capsys):
    (tmp_path / "sources.toml").write_text("")
    for source_path in (tmp_path, tmp_path / "sources.toml"):
        assert main(["run", "calendar_downtime", "--sources", str(source_path)]) == 1
        assert "maintenance_slots" in capsys.readouterr().err
