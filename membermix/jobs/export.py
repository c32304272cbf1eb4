"""Export the warehouse tables as a dashboard snapshot."""

import logging
from datetime import datetime
from typing import Any

from membermix.config import utc_now
from membermix.jobs.sync import sync
from membermix.operators.compact import (
    compact_overall_days,
    compact_store_days,
    build_snapshot_meta,
)
from membermix.runtime import cached
from membermix.sources.snapshot import Snapshot, write_snapshot
from membermix.sources.source import Source
from membermix.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def build_snapshot(
    warehouse: Warehouse, exported_at: datetime | None = None
) -> Snapshot:
    """Build a compact snapshot of the daily tables. `exported_at` defaults to now (UTC)."""
    store_days = compact_store_days(warehouse.store_daily.read())
    overall_days = compact_overall_days(warehouse.overall_daily.read())
    return Snapshot(
        store_days,
        overall_days,
        build_snapshot_meta(store_days, exported_at or utc_now()),
    )


def export_snapshot(
    warehouse: Warehouse, output_dir: str, exported_at: datetime | None = None
) -> str:
    """Write the daily tables as the current snapshot in `output_dir` and return its path."""
    snapshot = build_snapshot(warehouse, exported_at)
    with cached(snapshot.store_daily):
        path = write_snapshot(snapshot, output_dir)
    _log.info("exported the snapshot to %s", path)
    return path


def sync_and_export(
    source: Source, warehouse: Warehouse, output_dir: str, **sync_options: Any
) -> str:
    """Run the daily job: `sync`, then export a snapshot only if the sync succeeded."""
    sync(source, warehouse, **sync_options)
    return export_snapshot(warehouse, output_dir)
