"""Test the command-line interface."""

from typing import get_type_hints

import pytest

from larder.cli import OPTION_FORMS, find_jobs, main
from tests.support import at, data_dir, collect_sorted_tuples


def test_job_accepts_options_and_writes_output(spark, tmp_path):
    options = {
        "--data-dir": data_dir("sf0.001"),
        "--store-dir": tmp_path / "store",
        "--as-of": "2025-06-01T02:00+02:00",
        "--output": tmp_path / "result",
    }
    assert (
        main(
            ["product_features", *(f"{key}={value}" for key, value in options.items())]
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert set(collect_sorted_tuples(result_df, "event_timestamp")) == {
        (at("2025-06-01"),)
    }


@pytest.mark.parametrize("now, code", [("2025-07-01T00:30", 0), ("2025-08-01", 1)])
def test_failed_check_sets_exit_code(spark, now, code):
    assert (
        main(["freshness_report", "--data-dir", data_dir("sf0.001"), "--as-of", now])
        == code
    )


def test_help_lists_jobs_and_write_job_requires_store_dir(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "staged_feature_run" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["staged_feature_run", "--data-dir", "anywhere"])
    assert "--store-dir" in capsys.readouterr().err


def test_duration_option_is_passed_to_job(spark):
    options = ["--as-of", "2025-08-01", "--max-age", "40d"]
    assert main(["freshness_report", "--data-dir", data_dir("sf0.001"), *options]) == 0


@pytest.mark.parametrize(
    "job, option, message",
    [
        ("late_buffer_refresh", "--buffer=soon", "invalid duration"),
        ("feature_backfill", "--days-back=-1", "invalid whole_number"),
        ("customer_features", "--data-dir=nowhere", "does not exist"),
        ("training_set", "--features=nowhere:price", "unknown view"),
    ],
)
def test_invalid_option_prints_error_message(
    spark, capsys, tmp_path, job, option, message
):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                job,
                f"--data-dir={data_dir('sf0.001')}",
                f"--store-dir={tmp_path}",
                option,
            ]
        )
    assert message in capsys.readouterr().err


def test_cli_exposes_all_but_code_only_parameters():
    type_hints = (get_type_hints(job).items() for job in find_jobs().values())
    unsupported = {
        name
        for job_hints in type_hints
        for name, hint in job_hints
        if hint not in OPTION_FORMS
    }
    assert unsupported == {"spark", "store_dir", "return", "rules", "view"}
