"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from staymix.catalog import JOBS, queries
from staymix.cli import main
from staymix.plans.bookings.upsert import bookings_upsert
from staymix.plans.profiles.audits import baseline_audit
from staymix.plans.profiles.yearly import profile_as_of
from staymix.sources.tables import table_path, table_paths
from staymix.streaming.enrichment import read_enriched
from tests.builders import (
    make_booking,
    write_bookings_file,
    write_log_file,
    make_weather_record,
)
from tests.comparison import assert_matches_reference_sql


def run(*words: str, **options: object) -> None:
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize(
    "command", ["query", *(job.__name__.replace("_", "-") for job in JOBS)]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: staymix {command}" in capsys.readouterr().out


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"\[`(\w+)`\]", (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    )
    assert sorted(documented_queries) == sorted(queries())


def test_query_writes_result(spark, awkward_dir, tmp_path):
    run("query", "baseline_audit", data_dir=awkward_dir, result=tmp_path / "result")
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), baseline_audit, awkward_dir
    )


def test_batch_job_parses_typed_options(spark, awkward_dir, tmp_path):
    bookings_path, weather_path = table_paths(awkward_dir, "bookings", "weather_log")
    run(
        "build-profile-as-of",
        bookings=bookings_path,
        weather=weather_path,
        output=tmp_path,
        cutoff="2016-10-02T02:00+02:00",
        year=2016,
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path)), profile_as_of, awkward_dir
    )


def test_keyed_table_can_be_exported(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("read-keyed-table", table=tmp_path / "table")
    run(
        "merge-deliveries",
        bookings=table_path(awkward_dir, "bookings"),
        table=tmp_path / "table",
    )
    run("read-keyed-table", table=tmp_path / "table", result=tmp_path / "export")
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "export")), bookings_upsert, awkward_dir
    )


def test_job_prints_metrics(spark, tmp_path, capsys):
    weather_path = write_log_file(
        tmp_path / "log", [make_weather_record(1, "2016-08-04", 999.9)]
    )
    run("validate-log", weather=weather_path, output=tmp_path / "checked")
    assert json.loads(capsys.readouterr().out)["bad_temperature"] == 1


def test_streaming_job_drains_available_input(spark, tmp_path):
    for _ in range(2):
        bookings_path = write_bookings_file(
            spark, tmp_path / "bookings", [make_booking(1, "2020-08-04", 1)]
        )
    weather_path = write_log_file(
        tmp_path / "log", [make_weather_record(1, "2020-08-04", 5)]
    )
    output_path = tmp_path / "output"
    path_options = {
        "bookings": bookings_path,
        "weather": weather_path,
        "output": output_path,
        "checkpoint": tmp_path / "checkpoint",
    }
    run("start-enrichment", "--drain", **path_options, max_files=1, year=2020)
    assert read_enriched(spark, str(output_path)).count() == 2
    assert (output_path / "batch_id=1").exists()
