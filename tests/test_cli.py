"""Tests for the command-line interface."""

import json

import pytest

from coppice.cli import discover_jobs, main
from coppice.sources.tables import read_raw_table


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path, capsys):
    options = (
        "--features office purpose --min-depth 1 --risk-min-hit 9.5 --source-columns"
    )
    main(
        ["build-profiles", awkward_dir, "--output-dir", str(tmp_path), *options.split()]
    )

    assert "profile_type" in capsys.readouterr().out
    profile = read_raw_table(spark, tmp_path, "profiles").first()
    parameters = json.loads(profile.parameter_set)
    assert parameters["features_ordered"] == ["office", "purpose"]
    assert parameters["risk_min_hit_percentage_threshold"] == 9.5
    assert profile.source_counts == []


def test_writes_report_to_result_dir(spark, awkward_dir, tmp_path):
    options = (
        f"--first-day 2025-02-27 --last-day 2025-03-01 --result-dir {tmp_path}/report"
    )
    main(["open-workload-by-day", awkward_dir, *options.split()])
    work_dates = {
        row.work_date.isoformat()
        for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    assert work_dates == {"2025-02-27", "2025-02-28", "2025-03-01"}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("features", "message"),
    [
        ([], "at least one column"),
        (["office", "office"], "repeats office"),
        (["submitted_at"], "column submitted_at is timestamp_ntz"),
    ],
)
def test_invalid_features_exit_with_error_message(
    awkward_dir, capsys, features, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["build-profiles", awkward_dir, "--features", *features])
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_error_message(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["build-profiles", awkward_dir, "--dataset", "claims"])
    assert "there is no table claims" in capsys.readouterr().err


def test_every_command_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0
        assert f"coppice {name}" in capsys.readouterr().out
