"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from candlemill import cli
from candlemill.sinks.parquet import Snapshot
from tests.compare import assert_matches_sql


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_publishes_report_and_cleans_up_intermediate_files(
    spark, odd_dir, tmp_path, own_shared_folder
):
    run(spark, "yearly_scorecard", "--source", odd_dir, "--target", tmp_path / "out")
    assert_matches_sql(
        Snapshot(spark, tmp_path / "out" / "result").read(), odd_dir, "yearly_scorecard"
    )
    assert list(own_shared_folder.iterdir()) == []


def test_job_rejects_options_of_other_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            "top_movers --source a --target b --period 5d".split()
        )
    assert "--period" in capsys.readouterr().err


def test_conf_requires_key_value_pair_and_allows_equals_in_value():
    args = "top_movers --source a --target b --conf".split()
    assert cli.build_parser().parse_args([*args, "url=x;y=1"]).conf == [
        ("url", "x;y=1")
    ]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*args, "url"])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        job.__name__ in help_text
        for job in (*cli.TABLE_JOBS, *cli.REPORTS, *cli.CHECKS)
    )
