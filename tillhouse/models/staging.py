"""Parse, validate and deduplicate raw JSON records into typed events.

Each raw row is one *delivery* of an event. An event may be redelivered, either as a duplicate or as
a correction; only its latest valid delivery is kept.
"""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions import records
from tillhouse.functions.clock import parse_timestamp_ntz
from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.operators.dedupe import get_latest_per_key
from tillhouse.operators.sieve import find_duplicate_hashes, split_by_hash

RAW_SCHEMA = "event_data string, source_file string, file_row_number bigint, loaded_at timestamp_ntz"
RAW_KEY = ("source_file", "file_row_number")
DELIVERY_SORT_KEY = ("loaded_at", *RAW_KEY)
EVENT_SORT_KEY = ("event_at", "event_id")
REQUIRED_COLUMNS = ("event_id", "session_id", "event_at", "customer_id")
AMOUNT_COLUMNS = ("total_amount", "tax_amount", "shipping_amount")
PROFILE_COLUMNS = (
    "customer_email",
    "customer_first_name",
    "customer_last_name",
    "customer_country",
)
SESSION_ORIGIN_COLUMNS = ("acquisition_channel", "device_type")
ITEMS_COLUMN = "order_items_array"
# A fulfilment's line items, also stored in parsed form because every rebuild of the fact tables reads them.
SOLD_LINES_COLUMN = "sold_lines"
LINE_SCHEMA = "product_id string, product_name string, category string, unit_price double, quantity bigint"
# The shop's launch date. Earlier timestamps are still staged, but indicate an incorrect clock.
MIN_EVENT_TIME = datetime(2025, 1, 1)

# Maps each staging column to its JSON path and data type.
FIELDS: dict[str, tuple[str, DataType]] = {
    "event_id": ("event_id", StringType()),
    "session_id": ("session_id", StringType()),
    "event_at": ("event_timestamp", TimestampNTZType()),
    "event_type": ("event_type", StringType()),
    "customer_id": ("customer.customer_id", StringType()),
    "customer_email": ("customer.email", StringType()),
    "customer_first_name": ("customer.first_name", StringType()),
    "customer_last_name": ("customer.last_name", StringType()),
    "customer_country": ("customer.country", StringType()),
    "order_id": ("order.order_id", StringType()),
    "order_status": ("order.status", StringType()),
    "currency": ("order.currency", StringType()),
    "total_amount": ("order.total_amount", DoubleType()),
    "tax_amount": ("order.tax", DoubleType()),
    "shipping_amount": ("order.shipping", DoubleType()),
    "acquisition_channel": ("session.channel", StringType()),
    "device_type": ("session.device", StringType()),
    ITEMS_COLUMN: ("order.items", StringType()),
}

type ExtraColumns = Mapping[str, str]

# Only newer records have a campaign, so this staging column is opt-in.
CAMPAIGN_COLUMNS: ExtraColumns = {"campaign": "session.campaign"}


def declared_schema(extra: ExtraColumns | None = None) -> StructType:
    """Return the staging table schema, including the delivery lineage columns."""
    column_types = {name: data_type for name, (_, data_type) in FIELDS.items()}
    column_types |= {
        field.name: field.dataType
        for field in StructType.fromDDL(RAW_SCHEMA)
        if field.name in DELIVERY_SORT_KEY
    }
    column_types[SOLD_LINES_COLUMN] = ArrayType(StructType.fromDDL(LINE_SCHEMA))
    column_types |= {"updated_at": TimestampNTZType()} | dict.fromkeys(
        extra or (), StringType()
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def parse(
    raw: DataFrame, columns: Collection[str] = FIELDS, extra: ExtraColumns | None = None
) -> DataFrame:
    """Parse each raw row into a delivery with staging columns, lineage and, if invalid, a rejection ``reason``.

    Spark can't prune the fields it parses from JSON text, so callers list the ``columns`` they need besides
    ``REQUIRED_COLUMNS``. ``extra`` maps additional string columns to their dotted paths. Only invalid rows
    keep ``event_data``.
    """
    paths = {name: path for name, (path, _) in FIELDS.items()} | dict(extra or {})
    selected_columns = [
        name for name in paths if name in {*REQUIRED_COLUMNS, *columns, *(extra or ())}
    ]
    raw_fields = {
        name: f"record.{paths[name]}" for name in (*selected_columns, *AMOUNT_COLUMNS)
    }

    parsed = records.with_json_object(
        raw,
        "event_data",
        records.build_string_schema(paths[name] for name in raw_fields),
        "record",
    )
    raw_json = col("event_data")
    typed_columns = {
        name: records.parse_number(
            col(raw_fields[name]), raw_json, lit(f"$.{paths[name]}")
        )
        for name in AMOUNT_COLUMNS
    }
    typed_columns["event_at"] = parse_timestamp_ntz(raw_fields["event_at"])
    if ITEMS_COLUMN in selected_columns:
        typed_columns[ITEMS_COLUMN] = records.get_array_field_json(
            raw_json, paths[ITEMS_COLUMN], col(raw_fields[ITEMS_COLUMN])
        )
    parsed = with_columns_computed_once(parsed, typed_columns)
    parsed = parsed.withColumns(
        {
            name: col(raw_fields[name])
            for name in selected_columns
            if name not in typed_columns
        }
    )

    rejection_rules = {
        "not_an_object": "record IS NULL",
        **{f"no_{name}": f"{name} IS NULL" for name in REQUIRED_COLUMNS},
        "bad_amount": " OR ".join(
            f"({raw_fields[name]} IS NOT NULL AND {name} IS NULL)"
            for name in AMOUNT_COLUMNS
        ),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return parsed.withColumn("reason", expr(f"CASE {when_clauses} END")).select(
        *selected_columns,
        *DELIVERY_SORT_KEY,
        "reason",
        expr("IF(reason IS NULL, NULL, event_data) AS event_data"),
    )


def with_text_fields(raw: DataFrame, *names: str) -> DataFrame:
    """Add the named staging columns to raw rows as strings, without validating the rows."""
    paths = {name: FIELDS[name][0] for name in names}
    parsed = records.with_json_object(
        raw, "event_data", records.build_string_schema(paths.values()), "record"
    )
    return parsed.withColumns(
        {name: col(f"record.{path}") for name, path in paths.items()}
    ).drop("record")


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, with their lineage."""
    return deliveries.filter(isnull("reason")).drop("reason", "event_data")


def invalid(deliveries: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first matching rejection reason."""
    return deliveries.filter(isnotnull("reason")).select(
        *RAW_KEY, "loaded_at", "event_data", "reason"
    )


def event_version_struct(
    valid_deliveries: DataFrame, predicate: Column | None = None
) -> Column:
    """Pack a delivery's payload columns into a struct, which is null for rows that don't match ``predicate``."""
    version = struct(
        *(
            name
            for name in valid_deliveries.columns
            if name not in ("event_id", *DELIVERY_SORT_KEY)
        )
    )
    return version if predicate is None else when(predicate, version)


def deduplicate_events(
    valid_deliveries: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Keep the latest delivery of each event, then filter by ``predicate`` if given.

    Filtering first would be wrong, since a non-matching delivery may supersede a matching one.
    Non-matching deliveries need only their id and lineage for that, so their payload is nulled before the shuffle.
    """
    if predicate is None:
        return get_latest_per_key(
            valid_deliveries, ["event_id"], DELIVERY_SORT_KEY
        ).drop(*DELIVERY_SORT_KEY)
    packed = valid_deliveries.select(
        "event_id",
        *DELIVERY_SORT_KEY,
        event_version_struct(valid_deliveries, predicate).alias("event"),
    )
    return (
        deduplicate_events(packed)
        .filter(isnotnull("event"))
        .select("event_id", "event.*")
    )


def deduplicate_stored_events(stored_deliveries: DataFrame) -> DataFrame:
    """Like ``deduplicate_events``, for valid deliveries that are cheap to rescan. Only duplicated events are sorted."""
    duplicates, unique = split_by_hash(
        stored_deliveries,
        ["event_id"],
        find_duplicate_hashes(stored_deliveries, ["event_id"]),
    )
    return unique.drop(*DELIVERY_SORT_KEY).union(deduplicate_events(duplicates))


def is_fulfilment() -> Column:
    """Return a predicate for fulfilment events, which make an order count as a sale."""
    return expr("event_type = 'order_fulfilled'")


def parse_order_items() -> Column:
    """Parse ``ITEMS_COLUMN`` into an array of ``LINE_SCHEMA`` structs; unparseable values become null."""
    return transform(parse_raw_order_items(), basket_line)


def parse_raw_order_items() -> Column:
    """Parse ``ITEMS_COLUMN`` into an array of structs, leaving the values as strings."""
    item_schema = records.build_string_schema(
        ["product.id", "product.name", "product.category", "product.price", "quantity"]
    )
    return records.parse_array(ITEMS_COLUMN, item_schema)


def basket_line(item: Column, place: Column) -> Column:
    """Convert the ``parse_raw_order_items`` element at zero-based index ``place`` to a ``LINE_SCHEMA`` struct."""
    product = item["product"]
    items_json = col(ITEMS_COLUMN)
    price_path, quantity_path = (
        format_string(f"$[%d].{path}", place) for path in ("product.price", "quantity")
    )
    return struct(
        product["id"].alias("product_id"),
        product["name"].alias("product_name"),
        product["category"].alias("category"),
        records.parse_number(product["price"], items_json, price_path).alias(
            "unit_price"
        ),
        records.parse_whole_number(item["quantity"], items_json, quantity_path).alias(
            "quantity"
        ),
    )


def with_sold_lines(events: DataFrame) -> DataFrame:
    """Add ``SOLD_LINES_COLUMN``: the parsed line items for fulfilments, and null for other events."""
    return events.withColumn(
        SOLD_LINES_COLUMN, when(is_fulfilment(), parse_order_items())
    )


def nullify_non_sale_details(deliveries: DataFrame) -> DataFrame:
    """Set the profile and order columns to null for all events except fulfilments.

    The star schema reads them only for fulfilments, and they would account for most of the shuffle size.
    """
    detail_columns = {
        *PROFILE_COLUMNS,
        *AMOUNT_COLUMNS,
        ITEMS_COLUMN,
        "order_id",
        "order_status",
        "currency",
    }
    is_fulfilled = is_fulfilment()
    return deliveries.withColumns(
        {
            name: when(is_fulfilled, col(name))
            for name in deliveries.columns
            if name in detail_columns
        }
    )
