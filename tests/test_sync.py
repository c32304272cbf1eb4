"""Sync and export tests on the small chain dataset, with hand-computed expected values."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from membermix import DayRange
from membermix.jobs.export import export_snapshot, build_snapshot, sync_and_export
from membermix.jobs.sync import SyncResult, SyncRun, sync_with_late_arrivals, sync
from membermix.operators.audits import (
    reconcile_daily_tables,
    detect_store_attribute_drift,
)
from membermix.plans.ingest import corrected_days_repair
from membermix.sources.schemas import MEASURES, POS_ORDERS, SHOP
from membermix.sources.snapshot import (
    POINTER_FILE,
    read_document,
    read_snapshot,
    list_superseded_exports,
    write_document,
)
from membermix.sources.source import FileSource
from membermix.streaming.catalog import run_stream
from tests.chains import SMALL_CHAIN, SMALL_ORDERS
from tests.support import make_df, rows_of, write_streamable_source

JUNE = {"date_from": "2026-06-01", "date_to": "2026-06-05"}
STORE_DAYS = [
    ("2026-06-01", "", 40, 40, 100, 1),
    ("2026-06-01", "TWI001", 300, 100, 33.33, 3),
    ("2026-06-01", "TWI002", 800, 57, 7.13, 2),
    ("2026-06-02", "TWI001", 200, 200, 100, 1),
    ("2026-06-02", "TWI010", 0, 80, None, 2),
    ("2026-06-04", "POPUP", 600000, 600000, 100, 1),
    ("2026-06-04", "TWI003", -30, -30, 100, 1),
]
OVERALL_DAYS = [
    ("2026-06-01", 1140, 197, 17.28, 6),
    ("2026-06-02", 200, 280, 140, 3),
    ("2026-06-04", 599970, 599970, 100, 2),
]


def store_days(warehouse):
    return rows_of(warehouse.store_daily.read(), "biz_date", "shop_code", *MEASURES)


def read_overall_days(warehouse):
    return rows_of(warehouse.overall_daily.read(), "biz_date", *MEASURES)


def runs(warehouse):
    return rows_of(warehouse.sync_log.read().drop("sync_start", "sync_end"))


def with_orders(source, orders):
    return source.with_tables(pos_orders=make_df(source.spark, POS_ORDERS, orders))


def test_incremental_sync_reprocesses_only_last_synced_day(small, warehouse):
    assert warehouse.last_synced_day() is None
    assert sync(small, warehouse, **JUNE) == SyncResult(
        id=1, store_rows=7, overall_rows=3
    )
    assert (store_days(warehouse), read_overall_days(warehouse)) == (
        STORE_DAYS,
        OVERALL_DAYS,
    )

    late_orders = [(17, "2026-06-01 05:00:00", "TWI002", "20", None, 1)]
    new_orders = [(18, "2026-06-04 05:00:00", "TWI003", "20", None, 90)]
    sync(
        with_orders(small, SMALL_ORDERS + late_orders + new_orders),
        warehouse,
        today="2026-06-04",
    )
    assert store_days(warehouse) == STORE_DAYS[:-1] + [
        ("2026-06-04", "TWI003", 60, -30, -50, 2)
    ]
    assert runs(warehouse) == [
        (1, "2026-06-01", "2026-06-05", 7, 3),
        (2, "2026-06-04", "2026-06-05", 2, 1),
    ]
    first_run, second_run = warehouse.sync_log.read().orderBy("id").collect()
    assert (
        first_run.sync_start
        < first_run.sync_end
        < second_run.sync_start
        < second_run.sync_end
    )
    synced_at_by_date = dict(
        warehouse.store_daily.read().select("biz_date", "synced_at").collect()
    )
    assert synced_at_by_date[date(2026, 6, 2)] == first_run.sync_start
    assert synced_at_by_date[date(2026, 6, 4)] == second_run.sync_start


def test_late_arrival_sync_backfills_from_earliest_late_order(small, warehouse):
    sync(small, warehouse, **JUNE)
    late_orders = [
        (17, "2026-06-02 05:00:00", "TWI010", "20", None, 100, "2026-06-04 09:00:00")
    ]
    bad_timestamp_orders = [
        (18, "2000-01-01", "TWI010", "20", None, 1, "2026-06-04 09:00:00")
    ]
    source = with_orders(small, SMALL_ORDERS + late_orders + bad_timestamp_orders)
    sync_with_late_arrivals(
        source, warehouse, since=datetime(2026, 6, 4, 9), today="2026-06-04"
    )
    assert store_days(warehouse)[4] == ("2026-06-02", "TWI010", 100, 80, 80, 3)
    assert runs(warehouse)[-1] == (2, "2026-06-02", "2026-06-05", 4, 2)


def test_late_arrival_sync_does_not_rewrite_unaffected_days(small, warehouse):
    january_orders = [
        (17, "2026-01-05", "TWI001", "20", "M", 5),
        (18, "2026-01-06", "TWI001", "20"),
    ]
    sync(
        with_orders(small, SMALL_ORDERS + january_orders), warehouse, today="2026-06-04"
    )
    rows_before = set(rows_of(warehouse.store_daily.read()))
    late_orders = [(19, "2026-01-05", "TWI001", "20", None, 15, "2026-06-04 09:00:00")]
    source = with_orders(small, SMALL_ORDERS + january_orders + late_orders)
    assert sync_with_late_arrivals(
        source, warehouse, datetime(2026, 6, 4), "2026-06-04"
    ) == (2, 3, 2)
    rewritten_rows = set(rows_of(warehouse.store_daily.read())) - rows_before
    assert {row[0] for row in rewritten_rows} == {"2026-01-05", "2026-06-04"}
    assert store_days(warehouse)[0] == ("2026-01-05", "TWI001", 20, 5, 25, 2)


@pytest.mark.parametrize(
    "fill",
    [
        lambda source, folder: run_stream("sync", source, folder),
        lambda source, folder: corrected_days_repair(
            source.spark, source.folder, out=folder
        ),
    ],
    ids=["stream", "repair"],
)
def test_stored_future_date_does_not_stall_later_syncs(
    spark, warehouse, tmp_path, caplog, fill
):
    orders = [*SMALL_ORDERS, (17, "2036-01-01", "TWI001", "20", None, 1)]
    tables = {**SMALL_CHAIN, "pos_orders": orders}
    source = FileSource(spark, write_streamable_source(tmp_path / "tables", **tables))
    fill(source, warehouse.folder)

    updated_source = with_orders(
        source, [*orders, (18, "2026-06-06", "TWI002", "20", "M", 9)]
    )
    assert sync(updated_source, warehouse, today="2026-06-06") == (1, 2, 2)
    assert [row[0] for row in store_days(warehouse)[-2:]] == [
        "2026-06-06",
        "2036-01-01",
    ]
    assert "days after 2026-06-06, the last on 2036-01-01" in caplog.text


def test_full_sync_starts_at_first_day_and_deletes_nothing(small, warehouse):
    sync(small, warehouse, **JUNE)
    remaining_orders = [order for order in SMALL_ORDERS if order[2] != "TWI003"]
    sync(with_orders(small, remaining_orders), warehouse, full=True, today="2026-06-04")
    assert store_days(warehouse) == [
        ("2026-05-31", "TWI001", 999, 999, 100, 1),
        *STORE_DAYS,
    ]
    assert read_overall_days(warehouse)[-1] == ("2026-06-04", 600000, 600000, 100, 1)
    assert runs(warehouse)[-1] == (2, "2026-01-01", "2026-06-05", 7, 4)


def test_null_measures_stay_null_per_store_and_become_zero_overall(small, warehouse):
    null_price_orders = [
        (1, "2026-06-01", "A", "20", "M1", None),
        (2, "2026-06-02", "A", "20", None, None),
    ]
    sync(with_orders(small, null_price_orders), warehouse, **JUNE)
    assert [row[2:] for row in store_days(warehouse)] == [
        (None, None, None, 1),
        (None, 0, None, 1),
    ]
    assert [row[1:] for row in read_overall_days(warehouse)] == [(0, 0, 0, 1)] * 2


@pytest.mark.parametrize(
    "step", ["write_overall_days", "write_store_days", "write_log"]
)
def test_next_sync_recovers_from_failure_at_any_write(
    small, warehouse, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    sync(small, warehouse, date_from="2026-06-01", date_to="2026-06-02")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SyncRun, step, raise_interrupted)
        sync(small, warehouse, today="2026-06-04")
    assert store_days(warehouse)[:3] == STORE_DAYS[:3]

    assert sync(small, warehouse, today="2026-06-04").id == 2
    assert (store_days(warehouse), read_overall_days(warehouse)) == (
        STORE_DAYS,
        OVERALL_DAYS,
    )


def test_reconciliation_reports_day_missing_from_one_table(small, warehouse):
    sync(small, warehouse, **JUNE)
    store_daily_df = warehouse.store_daily.read().filter("biz_date < '2026-06-04'")
    reconciliation_df = reconcile_daily_tables(
        store_daily_df, warehouse.overall_daily.read()
    )
    assert rows_of(reconciliation_df, "order_count", "store_orders") == [
        (2, None),
        (3, 3),
        (6, 6),
    ]


def test_corrupt_warehouse_raises_instead_of_reading_as_empty(small, warehouse):
    revision_dir = Path(warehouse.store_daily.path, "00000001-part-0")
    revision_dir.mkdir(parents=True)
    (revision_dir / "_SUCCESS").touch()
    (revision_dir / "part-0.parquet").write_text("made-up damage")
    with pytest.raises((PySparkException, Py4JJavaError)):
        sync(small, warehouse, today="2026-06-04")


@pytest.mark.parametrize("table", ["shop", "shop_config"])
def test_duplicate_store_code_fails_sync_and_export_before_any_write(
    small, warehouse, table
):
    duplicated_df = small.table(table).union(
        small.table(table).filter("shop_code = 'TWI002'")
    )
    folder = f"{warehouse.folder}/snapshot"
    with pytest.raises(
        PySparkException, match=f"{table} lists store code 'TWI002' more than once"
    ):
        sync_and_export(
            small.with_tables(**{table: duplicated_df}), warehouse, folder, **JUNE
        )
    assert not Path(warehouse.folder).exists()


@pytest.mark.parametrize("option", ["date_from", "date_to", "today"])
def test_malformed_dates_fail_sync_before_any_write(small, warehouse, option):
    with pytest.raises(ValueError, match=option):
        sync(small, warehouse, **{option: "June"})
    assert not Path(warehouse.folder).exists()


def test_stored_days_keep_store_name_as_of_their_last_sync(spark, small, warehouse):
    sync(small, warehouse, **JUNE)
    renamed_source = small.with_tables(shop=make_df(spark, SHOP, [("TWI001", "新店")]))
    sync(renamed_source, warehouse, date_from="2026-06-02", date_to="2026-06-03")
    drifted_df = detect_store_attribute_drift(warehouse.store_daily.read()).filter(
        "outdated"
    )
    assert rows_of(drifted_df) == [
        ("TWI001", "2026-06-01", "北店", "0", "新店", "0", True)
    ]


def test_export_writes_sorted_json_and_replaces_previous_export(
    spark, small, warehouse, tmp_path
):
    folder = str(tmp_path / "snapshot")
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        read_snapshot(spark, folder)
    export_snapshot(warehouse, folder)
    assert rows_of(read_snapshot(spark, folder).meta.drop("exported_at")) == [
        (None, None, 0, 0)
    ]

    sync(small, warehouse, **JUNE)
    path = Path(export_snapshot(warehouse, folder, datetime(2026, 6, 5, 1, 2, 3, 456)))

    def read_lines(name):
        part_files = sorted((path / name).rglob("part-*"))
        return [
            line
            for part_file in part_files
            for line in part_file.read_text("utf-8").splitlines()
        ]

    assert read_lines("store_daily")[0] == (
        '{"d":"2026-06-01","sc":"TWI001","st":"0","sn":"北店","ta":300.0,"ma":100.0,"mr":33.33,'
        '"oc":3,"lat":25.05,"lon":121.56,"addr":"甲市乙區1號"}'
    )
    exported_rows = [json.loads(line) for line in read_lines("store_daily")]
    assert [(row["d"], row["sc"], row["mr"]) for row in exported_rows] == [
        (day, code, ratio) for day, code, _, _, ratio, _ in STORE_DAYS[1:]
    ]
    assert [
        tuple(json.loads(line).values()) for line in read_lines("overall_daily")
    ] == OVERALL_DAYS
    assert read_lines("meta") == [
        '{"min_date":"2026-06-01","max_date":"2026-06-04","exported_at":"2026-06-05 01:02:03",'
        '"store_count":5,"day_count":3}'
    ]
    assert read_snapshot(spark, folder).store_daily.agg(count("*")).first()[0] == 6

    manifest = json.loads(Path(folder, POINTER_FILE).read_text())
    for name, files in manifest.items():
        content = "".join(Path(folder, file).read_text("utf-8") for file in files)
        assert content.splitlines() == read_lines(name)
    assert list_superseded_exports(spark, folder) == []
    assert [
        Path(export_path).name[:8]
        for export_path in list_superseded_exports(spark, folder, 1)
    ] == ["00000001"]


def test_reading_snapshot_by_date_range_prunes_month_partitions(
    spark, small, warehouse, tmp_path
):
    folder = str(tmp_path / "snapshot")
    path = Path(sync_and_export(small, warehouse, folder, today="2026-06-04"))
    (may_file,) = path.glob("store_daily/month=2026-05-01/part-*")
    may_file.write_text("made-up damage")
    june_snapshot = read_snapshot(
        spark, folder, DayRange.through("2026-06-02", "2026-06-03")
    )
    assert len(june_snapshot.store_daily.collect()) == 6


@pytest.mark.parametrize("date_to", ["2026-06-01", "2026-06-05"])
def test_single_json_document_round_trips_exactly(
    spark, small, warehouse, tmp_path, date_to
):
    sync(small, warehouse, date_from="2026-06-01", date_to=date_to)
    snapshot = build_snapshot(warehouse, datetime(2026, 6, 5))
    write_document(snapshot, str(tmp_path / "parts"))
    document_path = tmp_path / "snapshot.json"
    document_path.write_bytes(
        b"".join(map(Path.read_bytes, sorted(tmp_path.glob("parts/part-*"))))
    )

    assert list(json.loads(document_path.read_bytes())) == [
        "meta",
        "store_daily",
        "overall_daily",
    ]
    assert list(map(rows_of, read_document(spark, str(document_path)))) == list(
        map(rows_of, snapshot)
    )
