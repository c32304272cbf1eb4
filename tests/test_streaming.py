"""Batch-by-batch tests for the streaming jobs. The job is restarted for every input batch."""

from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from membermix.sources import blocked_table
from membermix.sources.blocked_table import BlockPartitionedTable, IdBlocks
from membermix.sources.schemas import MEASURES, POS_ORDERS, SOURCE_TABLES
from membermix.sources.table import Table
from membermix.streaming import cancellations
from membermix.streaming import visits as member_visits
from membermix.streaming.area_windows import AreaWindows
from membermix.streaming.cancellations import QuickCancellations
from membermix.streaming.daily import BandDropAlerts, ClosedDays, StreamingSync
from membermix.streaming.job import read_stream
from membermix.streaming.revised import CorrectedStoreDays, FeedStoreDays
from membermix.streaming.visits import MemberVisits
from tests.support import make_arrow_table, make_df, with_ids, rows_of


@pytest.fixture
def feeder(spark, tmp_path, monkeypatch):
    """Return a factory for a job and a function that writes rows to its input streams and runs it.

    With `crash_after`, the first run fails right after writing the named table, so that Spark
    replays the batch against the data already stored.
    """
    file_counter = count()

    def make_job(job_class, streams, *static_inputs):
        job = job_class(spark, str(tmp_path / "job"), id_blocks=IdBlocks(width=10))

        def run():
            job.run(
                *(read_stream(spark, name, str(tmp_path / name)) for name in streams),
                *static_inputs,
            )

        def run_with_crash(table_name):
            def inject_failure(write):
                def write_then_fail(table, *args):
                    revision = write(table, *args)
                    if table.path.endswith(f"/{table_name}"):
                        raise InterruptedError
                    return revision

                return write_then_fail

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                for table_class in (Table, BlockPartitionedTable):
                    patch.setattr(
                        table_class, "write", inject_failure(table_class.write)
                    )
                run()

        def run_batch(*batches, crash_after=None):
            for name, rows in zip(streams, batches):
                (tmp_path / name).mkdir(exist_ok=True)
                path = tmp_path / name / f"{next(file_counter)}.parquet"
                pq.write_table(make_arrow_table(SOURCE_TABLES[name], rows), path)
            if crash_after:
                run_with_crash(crash_after)
            run()

        return job, run_batch

    return make_job


def test_late_order_updates_store_and_overall_daily_tables(feeder, small):
    job, run_batch = feeder(StreamingSync, ["pos_orders"], small)
    run_batch(
        [
            (1, "2026-06-01", "TWI001", "20", "M", 30),
            (2, "2026-06-01", "", "20", None, 50),
        ]
    )
    run_batch([(3, "2036-01-01", "TWI001", "20", "M", None)])
    run_batch([(4, "2026-06-01", "TWI001", "20", None, 20)], crash_after="store_daily")

    assert rows_of(
        job.warehouse.store_daily.read(), "biz_date", "shop_name", *MEASURES
    ) == [
        ("2026-06-01", "北店", 50, 30, 60, 2),
        ("2026-06-01", None, 50, 0, 0, 1),
        ("2036-01-01", "北店", None, None, None, 1),
    ]
    assert rows_of(job.warehouse.overall_daily.read(), "biz_date", *MEASURES) == [
        ("2026-06-01", 100, 30, 30, 3),
        ("2036-01-01", 0, 0, 0, 1),
    ]


def test_orders_after_daily_cutoff_are_recorded_as_late_exactly_once(feeder):
    job, run_batch = feeder(ClosedDays, ["pos_orders"])
    order_at_cutoff = (1, "2026-06-01", "A", "20", "M", 7, "2026-06-02 16:00:00")
    run_batch([order_at_cutoff], crash_after="late_orders")
    assert rows_of(job.days.read()) == [("2026-06-01", 0, 0, None, 1, 7)]
    run_batch(
        [
            (2, "2026-06-01", "A", "20", "M", 10, "2026-06-02 15:59:59.999999"),
            (3, "2026-06-01", "A", "20", None, 30, None),
        ]
    )
    assert rows_of(job.days.read()) == [("2026-06-01", 2, 40, 25, 1, 7)]
    assert rows_of(job.late_orders.read(), "order_id") == [(1,)]


def test_alerts_are_raised_updated_and_retracted(feeder):
    job, run_batch = feeder(BandDropAlerts, ["pos_orders"])
    orders = [("2026-06-01", "A", "20", "M", 10)] * 5 + [
        ("2026-06-02", "A", "20", None, 10)
    ] * 5
    run_batch(with_ids(orders))
    assert rows_of(job.alerts.read()) == [("A", "2026-06-02", 5, 0, 100)]
    run_batch([(11, "2026-06-01", "A", "20", None, 50)], crash_after="store_days")
    assert rows_of(job.alerts.read()) == [("A", "2026-06-02", 5, 0, 50)]
    run_batch([(12, "2026-06-02", "A", "20", "M", 25)])
    assert job.alerts.read().isEmpty()


def test_deduplication_keeps_earliest_valid_message_regardless_of_arrival_order(feeder):
    def make_message(message_id, store, price):
        # Synthetic feed message for order 1.
        fields = f'"created_at":"2026-06-01 00:00:00","shop_code":"{store}","price":"{price}"'
        return message_id, None, f'{{"order_id":1,"status":"20",{fields}}}'

    job, run_batch = feeder(FeedStoreDays, ["order_feed"])
    run_batch(
        [
            make_message(5, "A", 10),
            make_message(5, "A", 10),
            make_message(1, "A", "bad"),
        ]
    )
    run_batch([make_message(6, "A", 99), make_message(1, "A", "bad")])
    assert rows_of(job.figures()) == [("2026-06-01", "A", 1, 10, 0)]
    run_batch([make_message(2, "B", 20)], crash_after="ledger")
    assert rows_of(job.figures()) == [("2026-06-01", "B", 1, 20, 0)]
    assert rows_of(job.quarantine.read(), "message_id", "reason") == [(1, "bad_price")]


def test_order_changes_delete_restore_and_create_store_days(spark, feeder):
    orders = [
        (1, "2026-06-01", "A", "20", None, 10),
        (2, "2026-06-01", "B", "10", None, 20),
    ]
    job, run_batch = feeder(
        CorrectedStoreDays, ["order_changes"], make_df(spark, POS_ORDERS, orders)
    )
    run_batch([(1, 404, None, True)])
    assert rows_of(job.figures()) == [("2026-06-01", "A", 1, 10, 0)]
    run_batch(
        [(5, 1, None, True, "20"), (6, 2, None, None, "20", "M", 25)],
        crash_after="ledger",
    )
    assert rows_of(job.figures()) == [("2026-06-01", "B", 1, 25, 100)]
    run_batch(
        [
            (7, 1, None, False, "20", None, None),
            (4, 2, None, True),
            (5, 1, None, True, "20"),
        ]
    )
    assert rows_of(job.figures()) == [
        ("2026-06-01", "A", 1, 0, None),
        ("2026-06-01", "B", 1, 25, 100),
    ]


def test_store_days_update_without_reshuffling_ledger(
    spark, feeder, monkeypatch, capsys
):
    original_write = Table.write

    def explain_and_write(table, df, *args):
        df.explain()
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "write", explain_and_write)
    orders_df = make_df(spark, POS_ORDERS, [(1, "2026-06-01", "A", "20", None, 10)])
    job, run_batch = feeder(CorrectedStoreDays, ["order_changes"], orders_df)
    run_batch([(1, 1, None, False, "20", "M", 25)])
    plans = capsys.readouterr().out
    assert (
        "hashpartitioning(biz_date" in plans
        and "hashpartitioning(order_id" not in plans
    )
    assert rows_of(job.figures()) == [("2026-06-01", "A", 1, 25, 100)]


def test_duplicate_or_null_order_id_is_counted_once(spark, feeder):
    def make_order(order_id, store):
        return order_id, "2026-06-01", store, "20", None, 10

    orders = [
        make_order(1, "A"),
        make_order(None, "B"),
        make_order(-15, "C"),
        make_order(2, None),
        (3,),
    ] * 2
    job, run_batch = feeder(
        CorrectedStoreDays, ["order_changes"], make_df(spark, POS_ORDERS, orders)
    )
    run_batch([])
    assert rows_of(job.figures()) == [
        ("2026-06-01", store, 1, 10, 0) for store in "ABC"
    ]
    run_batch(
        [(1, 1, None, True), (2, None, None, True), (3, -15, None, None, "20", "M", 4)]
        * 2
    )
    assert rows_of(job.figures()) == [
        ("2026-06-01", "B", 1, 10, 0),
        ("2026-06-01", "C", 1, 4, 100),
    ]


def test_changes_without_any_orders_produce_no_store_days(spark, feeder):
    job, run_batch = feeder(
        CorrectedStoreDays, ["order_changes"], make_df(spark, POS_ORDERS, [])
    )
    run_batch([(1, 1, None, False, "20", "M", 25)])
    assert job.figures().isEmpty()


def test_each_order_falls_in_four_sliding_windows_for_its_area(feeder, small):
    job, run_batch = feeder(AreaWindows, ["pos_orders"], small.table("shops_area"))
    run_batch([(1, "2026-06-01 10:00:00", "TWI001", "20", "M", 10)])
    run_batch(
        [(2, "2026-06-01 09:59:59", "TWI001", "20", None, 30)], crash_after="windows"
    )
    assert rows_of(job.windows.read()) == [
        ("北", "2026-06-01 09:00:00", 1, 30, 0),
        ("北", "2026-06-01 09:15:00", 2, 40, 25),
        ("北", "2026-06-01 09:30:00", 2, 40, 25),
        ("北", "2026-06-01 09:45:00", 2, 40, 25),
        ("北", "2026-06-01 10:00:00", 1, 10, 100),
    ]


def test_late_order_merges_two_visits(feeder):
    def make_orders(*times):
        return with_ids([(f"2026-06-01 {time}", "A", "20", "M", 1) for time in times])

    def read_visits():
        rows = rows_of(job.visits.read(), "first_at", "last_at", "order_count")
        return [
            (first_at[11:], last_at[11:], order_count)
            for first_at, last_at, order_count in rows
        ]

    job, run_batch = feeder(MemberVisits, ["pos_orders"])
    run_batch(make_orders("10:00:00", "11:00:00", "11:30:01"))
    assert len(read_visits()) == 3
    run_batch(make_orders("10:30:00"), crash_after="visits")
    assert read_visits() == [("10:00:00", "11:00:00", 3), ("11:30:01", "11:30:01", 1)]
    run_batch(make_orders("10:01:00", "10:59:00", "12:00:01", "12:30:01"))
    assert read_visits() == [("10:00:00", "11:00:00", 5), ("11:30:01", "12:30:01", 3)]


def test_visits_are_looked_up_once_and_only_for_stored_weeks(
    feeder, monkeypatch, capsys
):
    original_near = member_visits._near
    original_write = BlockPartitionedTable.write
    lookup_rows = []

    def spy_near(stored, fragments, **kwargs):
        lookup_rows.extend(rows_of(fragments, "first_at"))
        return original_near(stored, fragments, **kwargs)

    def explain_and_write(table, df, *args):
        df.explain()
        return original_write(table, df, *args)

    def make_orders(*times):
        return with_ids([(time, "A", "20", "M", 1) for time in times])

    job, run_batch = feeder(MemberVisits, ["pos_orders"])
    run_batch(make_orders("2026-06-01 10:00:00"))
    monkeypatch.setattr(member_visits, "_near", spy_near)
    monkeypatch.setattr(BlockPartitionedTable, "write", explain_and_write)
    run_batch(make_orders("2026-06-01 10:10:00", "2026-06-20 10:00:00"))
    assert lookup_rows == [("2026-06-01 10:10:00",)]
    # Only the write's own plan has yet to execute: both of its branches reuse the materialized lookup.
    assert capsys.readouterr().out.count("isFinalPlan=false") == 1
    assert rows_of(job.visits.read(), "order_count") == [(1,), (2,)]


@pytest.mark.parametrize("week_start", [datetime(2026, 6, 4), datetime(1969, 12, 19)])
def test_visits_with_null_and_duplicate_orders_merge_across_week_boundary(
    feeder, week_start
):
    before, after = (week_start + timedelta(minutes=minutes) for minutes in (-10, 20))
    ignored_orders = [
        (2, None, "A", "20", "M"),
        (3, after, None, "20", "M"),
        (4, after, "A", "20", None),
    ]
    job, run_batch = feeder(MemberVisits, ["pos_orders"])
    run_batch([(1, before, "A", "20", "M", None)] * 2)
    run_batch([])
    run_batch([(None, after, "A", "20", "M", 5), *ignored_orders] * 2)
    assert rows_of(job.visits.read()) == [("M", "A", str(before), str(after), 4, 10)]


def test_cancellation_is_matched_once_regardless_of_arrival_order(feeder):
    def make_order(order_id):
        return order_id, "2026-06-01 10:00:00", "A", "20", None, 5

    early_void = (1, 2, "2026-06-01 10:00:59.9", False, None)
    in_window_void = (2, 1, "2026-06-01 11:00:00", True)
    unmatched_changes = [
        (3, 1, "2026-06-01 11:00:01", True),
        (4, 1, "2026-06-01 10:05:00", None, "20"),
    ]
    job, run_batch = feeder(QuickCancellations, ["pos_orders", "order_changes"])
    run_batch([make_order(1)], [early_void])
    run_batch(
        [make_order(2)],
        [early_void, in_window_void, in_window_void, *unmatched_changes],
        crash_after="voids",
    )
    run_batch([], [in_window_void])
    assert rows_of(job.matches.read()) == [
        (1, 2, "A", 5, False, 59),
        (2, 1, "A", 5, False, 3600),
    ]


def test_voids_are_cached_and_joined_only_to_referenced_sales(feeder, monkeypatch):
    original_join = cancellations.salted_join
    join_calls = []

    def spy_join(voids_df, sales_df, *args):
        join_calls.append((voids_df.is_cached, rows_of(sales_df, "order_id")))
        return original_join(voids_df, sales_df, *args)

    def make_orders(*ids):
        return [
            (order_id, "2026-06-01 10:00:00", "A", "20", None, 5) for order_id in ids
        ]

    def make_voids(*ids):
        return [(order_id, order_id, "2026-06-01 10:01:00", True) for order_id in ids]

    monkeypatch.setattr(cancellations, "salted_join", spy_join)
    job, run_batch = feeder(QuickCancellations, ["pos_orders", "order_changes"])
    run_batch(make_orders(1, 2, 3), make_voids(1, 4))
    run_batch(make_orders(4, 5, 21, 22), make_voids(2, 21))
    assert join_calls == [(True, [(1,)]), (True, [(2,), (4,), (21,)])]
    assert rows_of(job.matches.read_revision(2), "order_id") == [(2,), (4,), (21,)]


def test_voids_are_counted_per_order_only_in_blocks_above_hot_key_threshold(
    feeder, monkeypatch
):
    original_join = cancellations.salted_join
    key_counts = []

    def spy_join(voids_df, sales_df, key, row_id, how, counts):
        key_counts.append(rows_of(counts))
        return original_join(
            voids_df, sales_df, key, row_id, how, counts, hot_key_rows=2
        )

    monkeypatch.setattr(cancellations, "salted_join", spy_join)
    monkeypatch.setattr(cancellations, "HOT_KEY_ROWS", 2)
    orders = [
        (order_id, "2026-06-01 10:00:00", "A", "20") for order_id in (1, 21, None)
    ]
    voids = with_ids(
        [(order_id, "2026-06-01 10:01:00", True) for order_id in (1, 1, 1, 21, None)]
    )
    job, run_batch = feeder(QuickCancellations, ["pos_orders", "order_changes"])
    run_batch(orders, voids * 2)
    assert key_counts == [[(1, 3)]]
    assert rows_of(job.matches.read(), "order_id") == [(1,), (1,), (1,), (21,)]


def test_cancellations_handle_null_negative_and_duplicate_ids_and_empty_batch(feeder):
    def make_order(order_id, time="10:00:00", store="A"):
        return order_id, f"2026-06-01 {time}", store, "20", None, None

    def make_void(change_id, order_id):
        return change_id, order_id, "2026-06-01 10:30:00", True

    job, run_batch = feeder(QuickCancellations, ["pos_orders", "order_changes"])
    run_batch(
        [
            make_order(None),
            make_order(-15),
            make_order(1),
            make_order(1),
            make_order(2, "08:00:00"),
            make_order(2),
        ],
        [
            make_void(1, 1),
            make_void(2, 2),
            make_void(3, None),
            make_void(None, 1),
            make_void(4, 3),
            (5, 1, None, True),
        ],
    )
    run_batch([], [])
    run_batch(
        [make_order(None), make_order(1, "10:20:00", "B"), make_order(3, store=None)],
        [make_void(6, -15)] * 2,
    )
    assert rows_of(job.matches.read()) == [
        (1, 1, "B", None, False, 600),
        (2, 2, "A", None, False, 1800),
        (6, -15, "A", None, False, 1800),
    ]


@pytest.mark.parametrize(
    ("kind", "streams"),
    [
        (CorrectedStoreDays, ["order_changes"]),
        (FeedStoreDays, ["order_feed"]),
        (MemberVisits, ["pos_orders"]),
        (QuickCancellations, ["pos_orders", "order_changes"]),
    ],
)
def test_file_count_scanned_per_batch_stays_constant(
    spark, feeder, monkeypatch, kind, streams
):
    def make_order(week, minute=0):
        created_at = datetime(2026, 1, 5) + timedelta(weeks=week, minutes=minute)
        return 10 * week + minute, created_at, "A", "20", "M", 5

    def make_message(message_id, week):
        # Synthetic feed message for the given week's order.
        fields = (
            f'"order_id":{10 * week},"created_at":"{make_order(week)[1]}","status":"20"'
        )
        return message_id, None, f'{{{fields},"shop_code":"A"}}'

    def make_batch(week):
        """Return rows by stream: new data for `week` and late data for the previous week."""
        return {
            "pos_orders": [make_order(week), make_order(week - 1, 1)],
            "order_changes": [
                (10 * week, 10 * (week - 1), make_order(week - 1, 5)[1], True)
            ],
            "order_feed": [
                make_message(10 * week, week),
                make_message(10 * week + 1, week - 1),
            ],
        }

    original_scan = blocked_table.scan_versions
    files_per_batch = []

    def spy_scan(*args):
        files_per_batch[-1] += original_scan(*args).inputFiles()
        return original_scan(*args)

    monkeypatch.setattr(blocked_table, "scan_versions", spy_scan)
    static_inputs = [make_df(spark, POS_ORDERS, list(map(make_order, range(8))))] * (
        kind is CorrectedStoreDays
    )
    _, run_batch = feeder(kind, streams, *static_inputs)
    for week in range(1, 8):
        files_per_batch.append([])
        run_batch(*(make_batch(week)[name] for name in streams))
    assert len(files_per_batch[2]) > 0 and {
        len(files) for files in files_per_batch[2:]
    } == {len(files_per_batch[2])}


def test_visit_spanning_weeks_is_extended_at_both_ends(feeder):
    start = datetime(2026, 6, 3, 23, 45)
    times = [start + timedelta(minutes=minutes) for minutes in (0, 30, 60, -30)]
    orders = with_ids([(created_at, "A", "20", "M", 1) for created_at in times])
    job, run_batch = feeder(MemberVisits, ["pos_orders"])
    for batch in (orders[:2], orders[2:3], orders[3:]):
        run_batch(batch)
    assert rows_of(job.visits.read()) == [
        ("M", "A", str(times[3]), str(times[2]), 4, 4)
    ]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = MemberVisits(spark, str(tmp_path / "job"), every="100 milliseconds")
    (query,) = job.start(read_stream(spark, "pos_orders", str(input_dir)))
    try:
        for order_id in (1, 2):
            order_table = make_arrow_table(
                POS_ORDERS, [(order_id, "2026-06-01", "A", "20", "M", 5)]
            )
            pq.write_table(order_table, input_dir / ".arriving")
            (input_dir / ".arriving").rename(input_dir / f"{order_id}.parquet")
            query.processAllAvailable()
            assert rows_of(job.visits.read(), "order_count") == [(order_id,)]
    finally:
        query.stop()
