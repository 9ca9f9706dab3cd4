"""Tests for the command-line interface and the settings file."""

from __future__ import annotations

from datetime import date

import pytest

from basinrank import Settings, cli
from basinrank.settings import BoostingParams
from tests.support import read_csv_rows, listing, write_inputs


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_job_loads_settings_file_and_saves_result(run, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", listings=[listing("A"), listing("B", exchange="XZVL")]
    )
    (tmp_path / "settings.yml").write_text("universe:\n  exchanges: [XZVL]\n")
    options = [
        "--settings",
        tmp_path / "settings.yml",
        "--save",
        tmp_path / "result.csv",
    ]
    assert (
        run(
            "investable_universe",
            "--input-dir",
            tmp_path,
            input_dir,
            "--output-dir",
            tmp_path,
            *options,
        )
        == 0
    )
    assert [row["symbol"] for row in read_csv_rows(tmp_path / "result.csv")] == ["B"]


def test_prints_missing_input_to_stderr_and_result_to_stdout(run, tmp_path, capsys):
    input_dir = write_inputs(tmp_path, listings=[listing("A")])
    assert (
        run(
            "universe_snapshot",
            "--input-dir",
            input_dir,
            "--output-dir",
            tmp_path / "out",
        )
        == 1
    )
    assert "Cannot find the table issuer_registry" in capsys.readouterr().err
    write_inputs(tmp_path, issuer_registry=[])
    assert (
        run(
            "universe_snapshot",
            "--input-dir",
            input_dir,
            "--output-dir",
            input_dir,
            "--as-of",
            "2024-12-31",
        )
        == 0
    )
    assert "2024-12-31" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["train_ranker", "stream_profiles"])
def test_jobs_that_write_require_output_dir(run, job, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(job, "--input-dir", tmp_path)
    assert (
        exc_info.value.code == 2 and "required: --output-dir" in capsys.readouterr().err
    )


@pytest.mark.parametrize("job", [[], ["label_coefficients"], ["full_scoring_run"]])
def test_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_overrides_preserve_other_defaults():
    settings = Settings.from_mapping({"as_of": "2024-01-31", "ranker": {"depth": 2}})
    assert settings == Settings(date(2024, 1, 31), ranker=BoostingParams(600, 2, 0.03))


@pytest.mark.parametrize(
    "overrides", [{"ranker": {"tres": 5}}, {"universe": {"statuses": "Active"}}]
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises(ValueError, match="tres|Active"):
        Settings.from_mapping(overrides)
