"""Parse, validate and deduplicate raw order messages from POS terminals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct, when

from membermix.functions.calendar import parse_timestamp
from membermix.functions.json_text import with_pushdown_barrier, parse_raw_fields
from membermix.functions.money import MONEY
from membermix.sources.schemas import POS_ORDERS

_ORDER_FIELDS = ("order_id", "created_at", "shop_code", "status", "member_id", "price")
_ORDER_ID_PATTERN = r"\A[0-9]{1,18}\z"
_PRICE_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each message into order columns and a rejection `reason`, which is null if valid.

    Fields are validated as received, without trimming or coercion. Malformed payloads never fail
    the job. Only rejected messages keep their `payload`.
    """
    fields = parse_raw_fields(col("payload"), _ORDER_FIELDS)
    parsed = feed.select("*", with_pushdown_barrier(fields).alias("sent"))
    raw_order = col("sent")
    with_timestamp = parsed.withColumn(
        "created_at", parse_timestamp(raw_order["created_at"])
    )
    validated = with_timestamp.withColumn(
        "reason",
        when(raw_order.isNull(), "bad_json")
        .when(
            raw_order["order_id"].isNull()
            | ~raw_order["order_id"].rlike(_ORDER_ID_PATTERN),
            "bad_order_id",
        )
        .when(col("created_at").isNull(), "bad_time")
        .when(~raw_order["price"].rlike(_PRICE_PATTERN), "bad_price"),
    )
    return validated.selectExpr(
        "message_id",
        "reason",
        "IF(reason IS NULL, NULL, payload) AS payload",
        "try_cast(sent.order_id AS bigint) AS order_id",
        "created_at",
        "sent.shop_code",
        "sent.status",
        "sent.member_id",
        f"try_cast(sent.price AS {MONEY}) AS price",
        "received_at",
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, deduplicating redeliveries."""
    return (
        messages.filter("reason IS NOT NULL")
        .select("message_id", "reason", "payload")
        .distinct()
    )


def deduplicate_orders(messages: DataFrame) -> DataFrame:
    """Return one row per order, taking all fields from its valid message with the lowest id."""
    message_struct = struct(
        "message_id", *(name for name in POS_ORDERS if name != "order_id")
    )
    return (
        messages.filter("reason IS NULL")
        .groupBy("order_id")
        .agg(min_by(message_struct, "message_id").alias("sending"))
        .select("order_id", "sending.*")
    )
