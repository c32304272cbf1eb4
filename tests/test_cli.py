"""Tests for the command-line interface."""

import pytest

from membermix.cli import main
from membermix.jobs.dashboard import Dashboard
from membermix.plans.dashboard import dashboard_segment_filter
from membermix.plans.dashboard_sql import MATCHING_STORES, VIEW_HEADLINES
from membermix.streaming.catalog import STREAMS
from tests.chains import SMALL_CHAIN
from tests.support import assert_matches_sql, rows_of, write_streamable_source


def test_sync_and_dashboard_end_to_end(spark, awkward_dir, tmp_path):
    common_args = [
        f"--tables={awkward_dir}",
        f"--snapshot={tmp_path}/snapshot",
        "--today=2026-06-30",
    ]
    main(["sync", *common_args, f"--warehouse={tmp_path}/warehouse", "--full"])
    main(["dashboard", *common_args, f"--output={tmp_path}/dashboard"])
    headlines_df = Dashboard(spark, f"{tmp_path}/dashboard").headlines.read()
    assert_matches_sql(headlines_df, VIEW_HEADLINES, awkward_dir)
    filtered_df = dashboard_segment_filter(
        spark, awkward_dir, snapshot=f"{tmp_path}/snapshot"
    )
    assert not any("pos_orders" in file for file in filtered_df.inputFiles())
    assert_matches_sql(filtered_df, MATCHING_STORES, awkward_dir)


def test_restore_repair_and_backfill_write_revisions(warehouse, awkward_dir, capsys):
    common_args = [f"--tables={awkward_dir}", f"--warehouse={warehouse.folder}"]
    main(["restore", *common_args, "--today=2026-06-30"])
    main(["repair", *common_args])
    main(["backfill", *common_args])
    row_counts = [
        warehouse.store_daily.read_revision(revision).count()
        for revision in (1, 2, 3, 4)
    ]
    assert all(row_counts)
    main(["superseded", common_args[1]])
    assert capsys.readouterr().out == ""


def test_plan_runs_on_extract_with_parameter_overrides(spark, small_dir, tmp_path):
    extract_dir = f"{tmp_path}/extract"
    result_dir = f"{tmp_path}/result"
    date_args = ["--from=2026-06-01", "--through=2026-06-04"]
    main(["extract", f"--tables={small_dir}", *date_args, f"--output={extract_dir}"])
    plan_args = ["live_overall_query", "--set=date_to=2026-06-02"]
    main(["run", *plan_args, f"--tables={extract_dir}", f"--output={result_dir}"])
    assert rows_of(spark.read.parquet(result_dir), "ta", "oc") == [(1340, 9)]


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_job_runs_from_source_directory(spark, tmp_path, job):
    write_streamable_source(tmp_path, **SMALL_CHAIN)
    main(["stream", job, f"--tables={tmp_path}", f"--output={tmp_path}/job"])
    assert list(tmp_path.glob("job/progress/*/commits/0"))
    assert list(tmp_path.glob("job/*/00000001-*/_SUCCESS"))


def test_lists_plans_with_descriptions(capsys):
    main(["plans"])
    assert "store_trade_zones: Each store's trade zone" in capsys.readouterr().out


def test_rejects_malformed_date(capsys):
    with pytest.raises(SystemExit):
        main(["sync", "--tables=in", "--warehouse=out", "--from=06/01/2026"])
    assert "YYYY-MM-DD" in capsys.readouterr().err
