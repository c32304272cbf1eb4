"""Tests for ingesting feeds, changes, requests and archives. Payloads and passwords are fake."""

import json

from membermix import DayRange
from membermix.jobs.archive import ArchiveTables
from membermix.jobs.corrections import MergedOrders, repair_daily_tables
from membermix.jobs.feed import get_booked_orders_table, load_feed, get_quarantine_table
from membermix.jobs.requests import process_requests, get_rejected_requests_table
from membermix.jobs.sync import sync
from membermix.operators.documents import (
    validate_documents,
    explode_document_rows,
    parse_documents,
)
from membermix.operators.feed import parse_messages
from membermix.operators.requests import validate_requests
from membermix.plans.ingest import corrected_days_repair
from membermix.sources import schemas
from membermix.sources.source import FileSource
from tests.chains import SMALL_CHAIN, SMALL_ORDERS
from tests.support import make_df, with_ids, rows_of, write_source


def make_order_message(order_id="1", price='"5"', created_at='"2026-06-01 00:00:00"'):
    return f'{{"order_id":{order_id},"created_at":{created_at},"status":20,"price":{price}}}'


def make_feed_df(spark, payloads):
    return make_df(
        spark, schemas.ORDER_FEED, with_ids([(None, payload) for payload in payloads])
    )


def make_archive_df(spark, payloads):
    return make_df(
        spark, schemas.SNAPSHOT_ARCHIVE, with_ids([(payload,) for payload in payloads])
    )


def test_parse_messages_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        make_order_message(price="1234567890123456.78"): None,
        make_order_message(price="null", order_id='"007"'): None,
        make_order_message(price='"x","price":-1.5'): None,
        None: "bad_json",
        make_order_message() + "x": "bad_json",
        "{}": "bad_order_id",
        make_order_message(order_id="1.0", price='"x"'): "bad_order_id",
        make_order_message(order_id="-0"): "bad_order_id",
        make_order_message(order_id='"1\\n"'): "bad_order_id",
        make_order_message(created_at='"2026-06-01"', price='"x"'): "bad_time",
        make_order_message(price="1.500"): "bad_price",
        make_order_message(price="1e2"): "bad_price",
        make_order_message(price='" 5"'): "bad_price",
        make_order_message(price="true"): "bad_price",
    }
    parsed = (
        parse_messages(make_feed_df(spark, expected_reasons))
        .orderBy("message_id")
        .collect()
    )
    assert [row.reason for row in parsed] == list(expected_reasons.values())
    assert (str(parsed[0].price), parsed[0].status) == ("1234567890123456.78", "20")
    assert parsed[1].order_id == 7


def test_load_feed_deduplicates_orders_and_is_idempotent(spark, small, tmp_path):
    orders = get_booked_orders_table(spark, str(tmp_path))
    quarantine = get_quarantine_table(spark, str(tmp_path))
    orders.write(small.orders())
    feed_df = make_feed_df(
        spark,
        [
            make_order_message(99, '"x"'),
            make_order_message(99, 7),
            make_order_message('"099"', 8),
            make_order_message(1),
        ],
    )

    inserted_df = load_feed(feed_df.union(feed_df), orders, quarantine)
    assert rows_of(inserted_df, "order_id", "price") == [(99, 7)]
    assert load_feed(feed_df, orders, quarantine).isEmpty()
    assert rows_of(orders.read())[:-1] == rows_of(small.orders())
    assert rows_of(quarantine.read()) == [
        (1, "bad_price", make_order_message(99, '"x"'))
    ]


def test_merge_handles_out_of_order_changes_and_restores_deleted_orders(
    spark, small, tmp_path
):
    def make_changes_df(*changes):
        return make_df(spark, schemas.ORDER_CHANGES, list(changes))

    merged = MergedOrders(spark, str(tmp_path))
    unmatched = [(7, 404), (7, 404), (8, None)]
    first_batch_df = make_changes_df(
        (5, 1, None, True), (6, 2, None, None, "20", None, 1), *unmatched
    )
    merged.merge(first_batch_df, small.orders())
    assert merged.read().count() == 15
    merged.merge(
        make_changes_df((9, 1, None, False, "10", "M9", None), (3, 2, None, True))
    )
    merged.merge(first_batch_df)

    updated_df = merged.read().filter("last_change_id IS NOT NULL")
    assert rows_of(
        updated_df, "order_id", "shop_code", "member_id", "price", "last_change_id"
    ) == [
        (1, "TWI001", "M9", None, 9),
        (2, "TWI001", None, 1, 6),
    ]
    assert rows_of(merged.unmatched.read(), "change_id") == [(7,), (8,)]


def test_repair_writes_only_changed_rows(spark, small, warehouse):
    days = DayRange.through("2026-06-01", "2026-06-04")
    sync(small, warehouse, date_from=days.first, date_to=days.end)
    unchanged_row = rows_of(warehouse.overall_daily.read())[1]
    changes = [(1, 14, None, True), (2, 15, None, False, "90")]
    changes += [(3, 11, None, False, "20", "M", 743)]
    source = small.with_tables(
        order_changes=make_df(spark, schemas.ORDER_CHANGES, changes)
    )

    repairs_df = repair_daily_tables(
        source, warehouse, source.stores().replace("中店", "新店"), days
    )
    assert rows_of(repairs_df, "shop_code", "repair", "member_ratio") == [
        ("POPUP", "delete", None),
        ("TWI002", "update", 100),
        ("TWI003", "delete", None),
    ]
    stored_rows = rows_of(
        warehouse.store_daily.read(), "biz_date", "shop_name", "member_ratio"
    )
    assert len(stored_rows) == 5 and ("2026-06-01", "中店", 100) in stored_rows
    first_row, second_row = rows_of(warehouse.overall_daily.read())
    assert (first_row[:5], second_row) == (
        ("2026-06-01", 1140, 940, 82.46, 6),
        unchanged_row,
    )
    assert repair_daily_tables(source, warehouse, source.stores(), days).isEmpty()


def test_repair_recomputes_only_affected_store_days(spark, small, warehouse):
    sync(small, warehouse, today="2026-06-04")
    # Reprice every order so that recomputing any other store-day would show up as a repair.
    repriced_df = small.orders().selectExpr("* EXCEPT (price)", "7 AS price")
    changes_df = make_df(
        spark, schemas.ORDER_CHANGES, [(1, 11, None, False, "20", "M", 3)]
    )
    source = small.with_tables(pos_orders=repriced_df, order_changes=changes_df)
    repairs_df = repair_daily_tables(source, warehouse, source.stores())
    assert rows_of(repairs_df) == [
        ("2026-06-01", "TWI002", "update", 10, 10, 100, 2, 2)
    ]
    overall_rows = rows_of(warehouse.overall_daily.read(), "biz_date", "total_amount")
    assert ("2026-06-01", 350) in overall_rows


def test_repair_stays_within_synced_date_range(spark, warehouse, tmp_path):
    orders = [*SMALL_ORDERS, (17, "2026-06-03", "TWI002", "10", None, 5)]
    changes = [(1, 17, None, False, "20", None, 5), (2, 16, None, False, "20", None, 1)]
    changes += [(3, 14, None, True), (4, 15, None, True)]
    tables = {**SMALL_CHAIN, "pos_orders": orders, "order_changes": changes}
    data_dir = write_source(tmp_path / "tables", **tables)
    sync(FileSource(spark, data_dir), warehouse, today="2026-06-04")
    corrected_days_repair(spark, data_dir, out=warehouse.folder)
    last_row = rows_of(warehouse.store_daily.read(), "biz_date", "shop_name", "lon")[-1]
    assert last_row == ("2026-06-03", "中店", 120.68)
    assert str(warehouse.last_synced_day()) == "2026-06-03"


def test_falsy_request_fields_are_treated_as_missing(spark):
    falsy = [
        "null",
        "false",
        "0",
        "-0.0",
        "0e5",
        '""',
        "[]",
        "[ ]",
        "{ }",
        '"x","password":0',
    ]
    truthy = [
        '"0"',
        '"false"',
        '"[]"',
        '"{}"',
        '" "',
        "true",
        "1",
        "[0]",
        '0,"password":"0"',
    ]
    bodies = [
        f'{{"from":"2026-6-1","to":"2026-6-1","password":{v}}}' for v in falsy + truthy
    ]
    bodies += [
        f'{{"password":"x","from":"2026-6-1","to":{v}}}'
        for v in ("0", "[]", '"0"', "1")
    ]
    requests_df = make_df(
        spark, schemas.RANGE_REQUESTS, with_ids([(None, body) for body in bodies])
    )
    expected = ["no_password"] * len(falsy) + ["ok"] * len(truthy)
    expected += ["no_dates", "no_dates", "bad_date", "bad_date"]
    assert [row[1] for row in rows_of(validate_requests(requests_df))] == expected


def test_valid_requests_are_served_and_rejections_logged_without_passwords(
    spark, small, tmp_path
):
    def make_body(date_from, date_to, password="made-up"):
        return json.dumps({"from": date_from, "to": date_to, "password": password})

    bodies = [
        make_body("2026-6-1", "2026-6-4"),
        make_body("0001-01-02", "9999-12-31"),
        make_body("2026-06-04", "2026-06-01"),
        make_body("2026-06-03", "2026-06-03"),
        make_body("2027-01-01", "2027-01-02"),
        " { } ",
        '{"other":1}',
        make_body("", "x"),
        make_body("2026-06-01 ", "2026-06-04"),
    ]
    requests_df = make_df(
        spark, schemas.RANGE_REQUESTS, with_ids([(None, body) for body in bodies])
    )
    rejected = get_rejected_requests_table(spark, str(tmp_path))
    responses_df = process_requests(
        small.with_tables(range_requests=requests_df), rejected
    )
    assert rows_of(responses_df, "request_id", "oc") == [
        (1, 11),
        (2, 13),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    assert rows_of(rejected.read()) == [
        (6, "no_body", 400),
        (7, "no_password", 401),
        (8, "no_dates", 400),
        (9, "bad_date", 500),
    ]


def test_unparseable_values_become_null_without_dropping_rows(spark):
    rows_json = """[{"d":"2025-1-1","sc":7,"ta":"x","ma":"2.5","oc":3.0}, null, 5,
               {"d":"2025-01-02","oc":1,"oc":2}]"""
    documents_df = parse_documents(
        make_archive_df(spark, [f'{{"meta":[],"store_daily":{rows_json}}}'])
    )
    assert rows_of(
        explode_document_rows(documents_df), "row_pos", "d", "sc", "ta", "ma", "oc"
    ) == [
        (1, None, "7", None, 2.5, 3),
        (2, None, None, None, None, None),
        (3, None, None, None, None, None),
        (4, "2025-01-02", None, None, None, 2),
    ]


def test_single_malformed_value_is_not_coerced(spark):
    fields = ['"d":"2025-1-1"', '"d":"2025-01-01 x"', '"d":"0000-01-01"']
    fields += ['"d":20000', '"d":"20000"']
    fields += [
        '"d":"+12025-01-01"',
        '"ta":"NaN"',
        '"ta":1e999',
        '"oc":1.5',
        '"ta":""',
        '"ta":true',
    ]
    timestamps = [
        "1700000000",
        '"2025-01-01T00:00:00"',
        '"2025-01-01 24:00:00"',
        '"2025-01-01"',
    ]
    payloads = [f'{{"store_daily":[{{{field}}}]}}' for field in fields]
    payloads += [
        f'{{"meta":{{"exported_at":{ts}}},"store_daily":[{{}}]}}' for ts in timestamps
    ]
    exploded_df = explode_document_rows(
        parse_documents(make_archive_df(spark, payloads))
    )
    actual = rows_of(exploded_df, "export_id", "exported_at", "d", "ta", "oc")
    assert actual == with_ids([(None,) * 4] * len(payloads))


def test_parsing_requires_json_number_syntax_and_object_rows(spark):
    edge_cases = r"""{"ta":"12d","ma":"7f","mr":"0x1p4","oc":10000000.0,"sn":"a\": \"b"},
              "{\"sc\":\"A\",\"ta\":1}", [{"sc":"A"}], {"ta":1e2,"ma":"-0.5","mr":" 1","oc":2e1}"""
    payloads = [
        f'{{"store_daily":[{edge_cases}]}}',
        '{"store_daily":[{"sc":"A"}],"store_daily":"[x"}',
    ]
    exploded_df = explode_document_rows(
        parse_documents(make_archive_df(spark, payloads))
    )
    assert rows_of(
        exploded_df, "export_id", "row_pos", "sc", "sn", "ta", "ma", "mr", "oc"
    ) == [
        (1, 1, None, 'a": "b', None, None, None, 10_000_000),
        (1, 2, None, None, None, None, None, None),
        (1, 3, None, None, None, None, None, None),
        (1, 4, None, None, 100, -0.5, None, 20),
    ]


def test_document_validation_statuses(spark):
    empty_meta = '"meta":{"store_count":0,"day_count":0}'
    expected_statuses = {
        f'{{{empty_meta},"store_daily":[],"overall_daily":7}}': "ok",
        f'{{{empty_meta},"store_daily":5,"store_daily":[]}}': "ok",
        '{"meta":{},"store_daily":[]}': "meta_mismatch",
        '{"meta":"{}","store_daily":[]}': "no_meta",
        '{"store_daily":[],"store_daily":5}': "unreadable",
        '{"store_daily":"[]"}': "unreadable",
        '{"store_daily":[{"sc":"A"}],"store_daily":"[x"}': "unreadable",
        '{"meta":{},"meta":"{}","store_daily":[]}': "no_meta",
        '{"store_daily":{}}': "unreadable",
        '{"store_daily":[{}],"overall_daily":[': "unreadable",
    }
    actual = rows_of(
        validate_documents(parse_documents(make_archive_df(spark, expected_statuses)))
    )
    assert [row[1] for row in actual] == list(expected_statuses.values())


def test_archive_load_populates_tables_and_quarantines_malformed_documents(
    spark, tmp_path
):
    valid_json = """{"meta":{"day_count":1}, "store_daily":[{"sc":"A"}],
                "overall_daily":[{"oc":4},{"oc":5}]}"""
    tables = ArchiveTables(spark, str(tmp_path))
    tables.load(make_archive_df(spark, [valid_json, valid_json[:-9], None]))
    assert rows_of(tables.store_daily.read(), "export_id", "sc") == [(1, "A")]
    assert rows_of(tables.overall_daily.read(), "row_pos", "oc") == [(1, 4), (2, 5)]
    assert rows_of(tables.meta.read(), "export_id", "day_count") == [(1, 1)]
    assert rows_of(tables.quarantine.read()) == [(2, valid_json[:-9]), (3, None)]
