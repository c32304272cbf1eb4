"""Schemas as mappings of column name to Spark type. All timestamps are timezone-naive UTC."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

POS_ORDERS = {
    "order_id": "bigint",
    "created_at": "timestamp_ntz",
    "shop_code": "string",
    "status": "string",
    "member_id": "string",
    "price": "decimal(18,2)",
    "received_at": "timestamp_ntz",
}
SHOP = {"shop_code": "string", "shop_name": "string"}
SHOP_CONFIG = {"shop_code": "string", "digital": "int"}
SHOPS_AREA = {
    "row_id": "bigint",
    "shopcode": "string",
    "area": "string",
    "addr1": "string",
    "addr2": "string",
    "addr3": "string",
    "phone": "string",
    "openingtime": "string",
    "lon": "double",
    "lat": "double",
    "isenable": "int",
    "isdelivery": "int",
    "sms_addr": "string",
}
SHOP_HISTORY = {
    "version_id": "bigint",
    "shop_code": "string",
    "valid_from": "timestamp_ntz",
    "shop_name": "string",
    "digital": "int",
}
ORDER_CHANGES = {
    "change_id": "bigint",
    "order_id": "bigint",
    "changed_at": "timestamp_ntz",
    "deleted": "boolean",
    "status": "string",
    "member_id": "string",
    "price": "decimal(18,2)",
}
ORDER_FEED = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
RANGE_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "body": "string",
}
SAVED_VIEWS = {
    "view_id": "bigint",
    "date_from": "date",
    "date_to": "date",
    "bands": "array<int>",
    "number_from": "int",
    "number_to": "int",
    "store_type": "string",
    "hardware": "string",
    "lock_from": "date",
    "lock_to": "date",
}
SNAPSHOT_ARCHIVE = {"export_id": "bigint", "payload": "string"}

SOURCE_TABLES = {
    "pos_orders": POS_ORDERS,
    "shop": SHOP,
    "shop_config": SHOP_CONFIG,
    "shops_area": SHOPS_AREA,
    "shop_history": SHOP_HISTORY,
    "order_changes": ORDER_CHANGES,
    "order_feed": ORDER_FEED,
    "range_requests": RANGE_REQUESTS,
    "saved_views": SAVED_VIEWS,
    "snapshot_archive": SNAPSHOT_ARCHIVE,
}
STORE_TABLES = ("shop", "shop_config", "shops_area")

MEASURES = {
    "total_amount": "decimal(18,2)",
    "member_amount": "decimal(18,2)",
    "member_ratio": "decimal(18,2)",
    "order_count": "bigint",
}
SALES_FIGURES = {
    "order_count": "bigint",
    "sales": "decimal(18,2)",
    "mix": "decimal(18,2)",
}
STORE_IDENTITY = {"store_type": "string", "shop_name": "string"}
STORE_LOCATION = {
    "area": "string",
    "addr1": "string",
    "addr2": "string",
    "addr3": "string",
    "phone": "string",
    "opening_time": "string",
    "lon": "double",
    "lat": "double",
    "is_enable": "int",
    "is_delivery": "int",
    "sms_addr": "string",
}
STORE_DIRECTORY = {"shop_code": "string", **STORE_IDENTITY, **STORE_LOCATION}
STORE_DAY_KEY = {"biz_date": "date", "shop_code": "string"}

STORE_DAILY = {
    **STORE_DAY_KEY,
    **STORE_IDENTITY,
    **MEASURES,
    **STORE_LOCATION,
    "synced_at": "timestamp_ntz",
}
OVERALL_DAILY = {"biz_date": "date", **MEASURES, "synced_at": "timestamp_ntz"}
SYNC_LOG = {
    "id": "bigint",
    "sync_start": "timestamp_ntz",
    "sync_end": "timestamp_ntz",
    "date_from": "date",
    "date_to": "date",
    "store_rows": "bigint",
    "overall_rows": "bigint",
}
QUARANTINED_MESSAGES = {"message_id": "bigint", "reason": "string", "payload": "string"}

# Abbreviated snapshot field names: date, store code, store type, store name, total amount, member
# amount, member ratio, order count, coordinates and address.
COMPACT_STORE_DAY = {
    "d": "date",
    "sc": "string",
    "st": "string",
    "sn": "string",
    "ta": "double",
    "ma": "double",
    "mr": "double",
    "oc": "bigint",
    "lat": "double",
    "lon": "double",
    "addr": "string",
}
COMPACT_OVERALL_DAY = {
    "d": "date",
    "ta": "double",
    "ma": "double",
    "mr": "double",
    "oc": "bigint",
}
SNAPSHOT_META = {
    "min_date": "date",
    "max_date": "date",
    "exported_at": "timestamp_ntz",
    "store_count": "bigint",
    "day_count": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def cast_exprs(schema: Schema) -> list[str]:
    """Return SQL expressions that select and cast columns to match `schema`."""
    return [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]


def to_string_schema(columns: Iterable[str]) -> Schema:
    """Return an all-string schema for reading values that may be malformed."""
    return dict.fromkeys(columns, "string")
