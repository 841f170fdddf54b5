"""Check that the CLI passes options to jobs and reports their outcome in the exit code."""

import datetime as dt
import json

import pytest

from marketlake.cli import build_parser, main
from marketlake.jobs import JOBS
from marketlake.plans.gold.replenishment import GOLD_TABLE
from marketlake.sources import Lake
from marketlake.sources.tables import Table
from tests.support import (
    add_file,
    assert_rows,
    make_change_row,
    make_item_row,
    make_source,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return make_source(
        tmp_path,
        raw_products=[("p1", "toys", "10")],
        raw_orders=[("o1",)],
        raw_items=[make_item_row("o1", "p1")],
        raw_reviews=[("r1", "o1")],
    )


def run_cli(*args) -> int:
    return main([str(arg) for arg in args])


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_gold_job_uses_current_timestamp_and_given_policy(spark, source, lake_dir):
    started_at = dt.datetime.now(dt.UTC)
    command = ("replenishment_gold", "--source", source, "--target", lake_dir)
    assert run_cli(*command, "--policy", "0.05,0.01") == 0
    ((*_, status, run_at),) = collect_sorted_rows(
        Lake(spark, lake_dir).read(GOLD_TABLE)
    )
    assert status == "URGENTE" and run_at >= started_at


def test_job_error_returns_nonzero_exit_code(tmp_path, lake_dir):
    assert (
        run_cli(
            "replenishment_gold", "--source", tmp_path / "missing", "--target", lake_dir
        )
        == 1
    )


def test_daily_run_fails_when_quality_checks_fail(source, lake_dir):
    command = ("replenishment_daily_run", "--source", source, "--target", lake_dir)
    assert run_cli(*command) == 1
    assert (
        run_cli(*command, "--row-threshold", 0, "--run-at", "2025-05-05T23:59:59") == 0
    )


def test_integrity_check_reports_orphans_and_fails(source, capsys):
    assert run_cli("review_order_integrity_check", "--source", source) == 0
    add_file(source, "raw_reviews", [("r2", "O1")])
    assert run_cli("review_order_integrity_check", "--source", source) == 1
    assert "r2|O1" in capsys.readouterr().out


def test_jobs_read_upstream_output_from_lake(spark, source, tmp_path, lake_dir):
    batch = make_source(
        tmp_path,
        item_changes=[make_change_row(1, "INSERT", *make_item_row("o2", "p1"))],
    )
    config_path = tmp_path / "sources.json"
    output = tmp_path / "totals"
    source_configs = [
        {"kind": "lake", "root": lake_dir, "tables": ["raw_items"]},
        {"kind": "files", "folder": str(source)},
    ]
    config_path.write_text(json.dumps(source_configs))
    copy_command = ("raw_layer_copy", "--names", "raw_items")
    assert run_cli(*copy_command, "--source", source, "--target", lake_dir) == 0
    assert run_cli("item_replica_merge", "--source", batch, "--target", lake_dir) == 0
    assert (
        run_cli("category_reorder_summary", "--source", config_path, "--output", output)
        == 0
    )
    assert_rows(Table(spark, output).read(), [("toys", 0, 0, 1, 2)])


def test_unused_folders_lists_superseded_and_unpublished_writes(
    spark, source, tmp_path, lake_dir
):
    for job in ("replenishment_gold", "replenishment_gold", "replenishment_daily_run"):
        run_cli(job, "--source", source, "--target", lake_dir)
    assert (
        run_cli("unused_folders", "--target", lake_dir, "--output", tmp_path / "unused")
        == 0
    )
    unused = collect_sorted_rows(Table(spark, tmp_path / "unused").read())
    active_files = " ".join(spark.table("gold.replenishment").inputFiles())
    assert [table for table, _ in unused] == [GOLD_TABLE] * 2
    assert not any(folder.rpartition("/")[2] in active_files for _, folder in unused)
