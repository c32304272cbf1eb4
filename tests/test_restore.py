"""Tests for restoring and backfilling warehouse history. The archived documents are synthetic."""

import json

import pytest

from membermix.jobs.archive import ArchiveTables
from membermix.jobs.restore import (
    backfill_store_details,
    restore_and_sync,
    restore_warehouse,
)
from membermix.jobs.sync import sync
from membermix.sources.schemas import MEASURES, SHOP_HISTORY, SNAPSHOT_ARCHIVE
from tests.support import make_df, with_ids, rows_of


def test_sync_after_restore_resumes_from_latest_non_future_date(
    spark, small, warehouse
):
    old_row = {
        "d": "2025-12-01",
        "sc": "A",
        "ta": 1.005,
        "ma": -2.675,
        "mr": 77,
        "oc": 2,
    }
    documents = [
        {
            "store_daily": [{**old_row, "oc": 9}],
            "overall_daily": [{"d": old_row["d"], "ta": 1}],
        },
        {
            "store_daily": [old_row],
            "overall_daily": [{"d": old_row["d"], "ta": 50, "oc": 7}],
        },
        {
            "store_daily": [
                {"d": "2026-06-04", "sc": code, "oc": 5} for code in ("GONE", "POPUP")
            ]
        },
        {"store_daily": [{"d": "2036-01-01", "sc": "A", "ta": 4, "ma": 1, "oc": 1}]},
    ]
    payloads = [*map(json.dumps, documents), '{"store_daily":[']
    archive_df = make_df(
        spark, SNAPSHOT_ARCHIVE, with_ids([(payload,) for payload in payloads])
    )

    result = restore_and_sync(
        small.with_tables(snapshot_archive=archive_df), warehouse, "2026-06-04"
    )
    assert (result.store_rows, result.overall_rows) == (2, 1)
    assert rows_of(
        warehouse.store_daily.read(), "biz_date", "shop_code", *MEASURES
    ) == [
        ("2025-12-01", "A", 1.01, -2.68, 77, 2),
        ("2026-06-04", "GONE", None, None, None, 5),
        ("2026-06-04", "POPUP", 600000, 600000, 100, 1),
        ("2026-06-04", "TWI003", -30, -30, 100, 1),
        ("2036-01-01", "A", 4, 1, None, 1),
    ]
    assert rows_of(warehouse.overall_daily.read(), "biz_date", *MEASURES) == [
        ("2025-12-01", 50, 0, 0, 7),
        ("2026-06-04", 599970, 599970, 100, 2),
        ("2036-01-01", 4, 1, 25, 1),
    ]
    tables = ArchiveTables(spark, f"{warehouse.folder}/archive")
    assert rows_of(tables.quarantine.read(), "export_id") == [(5,)]
    with pytest.raises(ValueError, match="not empty"):
        restore_warehouse(archive_df, warehouse, tables)


def test_backfill_updates_only_store_name_and_type_and_is_idempotent(
    spark, small, warehouse
):
    sync(small, warehouse, today="2026-06-04")
    other_values = rows_of(warehouse.store_daily.read().drop("shop_name", "store_type"))
    versions = [
        ("TWI001", "2026-05-31 16:00:00", "早店", 1),
        ("TWI001", "2026-05-31 16:00:00", "舊店", None),
        ("TWI001", "2026-06-02 15:59:59.999999", "北店", 0),
        ("TWI002", None, "無時", 0),
    ]
    history_df = make_df(spark, SHOP_HISTORY, with_ids(versions))

    updated_df = backfill_store_details(warehouse, history_df)
    assert rows_of(updated_df, "biz_date", "shop_name", "store_type") == [
        ("2026-06-01", "舊店", None)
    ]
    assert backfill_store_details(warehouse, history_df).isEmpty()
    assert (
        rows_of(warehouse.store_daily.read().drop("shop_name", "store_type"))
        == other_values
    )
    assert len(warehouse.overall_daily.revisions()) == 1
