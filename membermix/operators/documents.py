"""Snapshots as single documents: ``{"meta": {}, "store_daily": [], "overall_daily": []}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    greatest,
    least,
    max_by,
    struct,
    transform,
    when,
    year,
    zip_with,
)

from membermix.functions.calendar import parse_date, parse_timestamp
from membermix.functions.json_text import (
    NUMBER_PATTERN,
    with_pushdown_barrier,
    parse_object,
    bind_once,
    clear_string_values,
)
from membermix.functions.numbers import finite_or_default
from membermix.operators.views import roll_up_stores
from membermix.sources.schemas import (
    COMPACT_OVERALL_DAY,
    COMPACT_STORE_DAY,
    SNAPSHOT_META,
    Schema,
    to_string_schema,
    to_ddl,
)

_ARRAY_SCHEMAS = {
    "store_daily": COMPACT_STORE_DAY,
    "overall_daily": COMPACT_OVERALL_DAY,
}
_META_STRING_DDL = f"struct<{to_ddl(to_string_schema(SNAPSHOT_META))}>"


def _parse_number(text: Column, data_type: str) -> Column:
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast(data_type))


def _parse_integer(text: Column) -> Column:
    decimal_value = _parse_number(text, "decimal(38,19)")
    return bind_once(
        decimal_value,
        lambda value: when(value == floor(value), value.try_cast("bigint")),
    )


_PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
    "double": lambda text: _parse_number(text, "double"),
    "bigint": _parse_integer,
}


def parse_documents(archive: DataFrame) -> DataFrame:
    """Parse each export into one row with typed `meta`, `store_daily` and `overall_daily` columns.

    A document is `readable` if it is a well-formed JSON object whose `store_daily` is an array.
    Only unreadable documents keep their `payload`. Values that fail type conversion become null.
    """
    payload = col("payload")
    document = coalesce(_parse_strict(payload), _parse_lenient(payload))
    parsed = archive.select(
        "*", with_pushdown_barrier(document).alias("document")
    ).selectExpr(
        "export_id",
        "document.store_daily IS NOT NULL AS readable",
        "IF(document.store_daily IS NULL, payload, NULL) AS payload",
        "document.*",
    )
    return parsed.withColumn("meta", _cast_struct_fields(col("meta"), SNAPSHOT_META))


def explode_document_rows(
    documents: DataFrame, array_col: str = "store_daily", *extra_cols: str
) -> DataFrame:
    """Explode `array_col` of each readable document, with the 1-based position as `row_pos`."""
    elements = documents.filter("readable").selectExpr(
        "export_id",
        "meta.exported_at",
        *extra_cols,
        f"posexplode({array_col}) AS (pos, element)",
    )
    rows = elements.selectExpr(
        "export_id",
        "CAST(pos + 1 AS bigint) AS row_pos",
        "exported_at",
        *extra_cols,
        "element.*",
    )
    double_cols = [
        column
        for column, data_type in _ARRAY_SCHEMAS[array_col].items()
        if data_type == "double"
    ]
    return rows.withColumns(
        {column: finite_or_default(col(column)) for column in double_cols}
    )


def build_document_store_views(documents: DataFrame) -> DataFrame:
    """Build each document's store view over all its days, using each store's first-row attributes."""
    day_count = expr("size(array_compact(array_distinct(store_daily.d)))")
    rows = explode_document_rows(
        documents.withColumn("day_count", day_count), "store_daily", "day_count"
    )
    return roll_up_stores(rows.filter("d IS NOT NULL"), "export_id", first_by="row_pos")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Validate each export's `meta` against its rows, and count missing and duplicate keys.

    A row's key is its date and store code. Validation uses array functions, so it needs no shuffle.
    """
    with_keys = documents.selectExpr(
        "*", "filter(store_daily, r -> r.d IS NOT NULL AND r.sc <> '') AS keyed"
    ).selectExpr(
        "*",
        "sort_array(transform(keyed, r -> concat(unix_date(r.d), ':', r.sc))) AS ids",
    )
    verdict = """
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN meta IS NULL THEN 'no_meta'
             WHEN meta.min_date <=> array_min(keyed.d)
              AND meta.max_date <=> array_max(keyed.d)
              AND meta.store_count <=> size(array_distinct(keyed.sc))
              AND meta.day_count <=> size(array_distinct(keyed.d)) THEN 'ok'
             ELSE 'meta_mismatch' END
    """
    duplicate_keys = "array_distinct(filter(ids, (id, i) -> id = get(ids, i - 1)))"
    return with_keys.selectExpr(
        "export_id",
        f"{verdict} AS verdict",
        "bigint(array_size(store_daily)) AS store_rows",
        "bigint(array_size(store_daily) - array_size(keyed)) AS unkeyed_rows",
        f"bigint(array_size({duplicate_keys})) AS repeated_keys",
    )


def merge_history(store_days: DataFrame) -> DataFrame:
    """Deduplicate overlapping exports, keeping the latest export's entire row per day and store.

    Exports without a timestamp sort oldest. Ties are broken by the highest `export_id`, then the
    highest `row_pos`. `versions` is the number of rows per key before deduplication.
    """
    return _get_latest_records(
        store_days.filter("sc <> ''"), COMPACT_STORE_DAY, "d", "sc"
    )


def merge_overall_history(overall_days: DataFrame) -> DataFrame:
    """Deduplicate the exports' chain-wide rows by day, using the same rules as `merge_history`."""
    return _get_latest_records(overall_days, COMPACT_OVERALL_DAY, "d")


def _get_latest_records(df: DataFrame, schema: Schema, *key_cols: str) -> DataFrame:
    value_cols = [name for name in schema if name not in key_cols]
    recency = struct("exported_at", "export_id", "row_pos")
    return (
        df.filter("d IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            max_by(struct(*value_cols, "export_id"), recency).alias("winner"),
            count("*").alias("versions"),
        )
        .select(*key_cols, "winner.*", "versions")
    )


def _parse_strict(payload: Column) -> Column:
    """Parse with the typed schema (fast path), returning null if any array value does not match."""
    array_fields = [
        f"{name} array<struct<{to_ddl(schema)}>>"
        for name, schema in _ARRAY_SCHEMAS.items()
    ]

    def null_if_year_out_of_range(document: Column) -> Column:
        # Spark's date format also accepts year 0 and signed years of any length.
        date_bounds = [
            agg(document[name]["d"])
            for name in _ARRAY_SCHEMAS
            for agg in (array_min, array_max)
        ]
        years = [year(day) for day in date_bounds]
        return when((least(*years) < 1) | (greatest(*years) > 9999), None).otherwise(
            document
        )

    ddl = ", ".join([f"meta {_META_STRING_DDL}", *array_fields])
    return bind_once(parse_object(payload, ddl), null_if_year_out_of_range)


def _parse_lenient(payload: Column) -> Column:
    """Parse every value as a string and cast it where possible (slower fallback).

    Read as a string, a JSON array is indistinguishable from a string containing one. The document's
    `skeleton`, a copy with all string values emptied, tells them apart.
    """
    ddl = to_ddl(to_string_schema(["meta", *_ARRAY_SCHEMAS]))

    def parse_nested(
        text: Column, skeleton: Column, open_bracket: str, data_type: str
    ) -> Column:
        return when(skeleton.startswith(open_bracket), from_json(text, data_type))

    def parse_rows(text: Column, skeleton: Column, schema: Schema) -> Column:
        elements = (
            parse_nested(json_col, skeleton, "[", "array<string>")
            for json_col in (text, skeleton)
        )
        raw_rows = zip_with(
            *elements,
            lambda a, b: parse_nested(a, b, "{", to_ddl(to_string_schema(schema))),
        )
        return transform(raw_rows, lambda row: _cast_struct_fields(row, schema))

    def build_document(raw_fields: Column, skeletons: Column) -> Column:
        meta = parse_nested(
            raw_fields["meta"], skeletons["meta"], "{", _META_STRING_DDL
        ).alias("meta")
        arrays = (
            parse_rows(raw_fields[name], skeletons[name], _ARRAY_SCHEMAS[name]).alias(
                name
            )
            for name in _ARRAY_SCHEMAS
        )
        return struct(meta, *arrays)

    raw_and_skeleton = parse_object(payload, ddl), from_json(
        clear_string_values(payload), ddl
    )
    return zip_with(*map(array, raw_and_skeleton), build_document)[0]


def _cast_struct_fields(raw_struct: Column, schema: Schema) -> Column:
    typed_fields = [
        _PARSERS_BY_TYPE[data_type](raw_struct[name]).alias(name)
        for name, data_type in schema.items()
    ]
    return when(raw_struct.isNotNull(), struct(*typed_fields))
