"""Profiles that show what really arrives, before a model silently ignores it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    map_entries,
    min_by,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from tillhouse.functions import records
from tillhouse.functions.clock import to_calendar_date
from tillhouse.functions.text import normalize_text
from tillhouse.models import staging
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import materialize

# Upper limits of the delay bands; an event loaded before its own time is early.
DELAY_BANDS = {
    "within_1h": timedelta(hours=1),
    "within_1d": timedelta(days=1),
    "within_3d": timedelta(days=3),
}
# Two deliveries that agree in these columns are the same version of an event.
VERSION_COLUMNS = ("event_at", "event_type", "order_id", *staging.AMOUNT_COLUMNS)
# The staging columns that reports group by, in which each spelling becomes a group of its own.
LABEL_COLUMNS = ("event_type", "acquisition_channel", "device_type", "customer_country")


def event_types(raw: DataFrame) -> DataFrame:
    """Each spelling of the event type among all raw rows, valid or not, with its number of rows."""
    return (
        staging.with_text_fields(raw, "event_type")
        .groupBy("event_type")
        .agg(count("*").alias("row_count"))
    )


def stray_spellings(stg_events: DataFrame) -> DataFrame:
    """The values in ``LABEL_COLUMNS`` that differ from their ``usual_spelling`` only in case or outer spaces.

    The usual spelling is the one with the most events, and of several the first by code point.
    """
    most_used = Window.partitionBy("column_name", normalize_text("spelling")).orderBy(
        desc("events"), "spelling"
    )
    return (
        stg_events.unpivot([], list(LABEL_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("events"))
        .withColumn("usual_spelling", F.first("spelling").over(most_used))
        .withColumn("usual_events", F.first("events").over(most_used))
        .filter(col("spelling") != col("usual_spelling"))
    )


def customer_count_and_sample(dim_customers: DataFrame) -> DataFrame:
    """Exactly one row: the ``row_count``, and the customer with the least id, or nulls if there is none."""
    sample = min_by(struct("*"), "customer_id").alias("sample")
    return dim_customers.agg(count("*").alias("row_count"), sample).select(
        "row_count", "sample.*"
    )


def _load_span(
    first: str = "loaded_at", last: str = "loaded_at"
) -> tuple[Column, Column]:
    return F.min(first).alias("first_loaded_at"), F.max(last).alias("last_loaded_at")


def repeated_events(raw: DataFrame) -> DataFrame:
    """The events with more than one valid delivery; one version means a plain repeat.

    Few events repeat, so they are found by a plain count before the costlier distinct counts run.
    """
    valid = staging.filter_valid_deliveries(staging.parse(raw, VERSION_COLUMNS))
    deliveries = materialize(
        valid.select("event_id", "source_file", "loaded_at", *VERSION_COLUMNS)
    )
    repeated = deliveries.groupBy("event_id").count().filter(col("count") > 1)
    return (
        skew_safe_join(deliveries, repeated, "event_id", "left_semi")
        .groupBy("event_id")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("source_file").alias("files"),
            count_distinct(struct(*VERSION_COLUMNS)).alias("versions"),
            *_load_span(),
        )
    )


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Valid deliveries per load day and delay band, and how many of them were their event's first.

    Two grouping sets give both counts in one pass: one counts each cell, the other finds the cell of
    each event's first delivery.
    """
    delay = col("loaded_at") - col("event_at")
    band = when(delay < lit(timedelta(0)), "early")
    for name, limit in DELAY_BANDS.items():
        band = band.when(delay <= lit(limit), name)
    cell = struct(
        to_calendar_date("loaded_at").alias("load_date"),
        band.otherwise("beyond_3d").alias("delay_band"),
    )
    of_event = isnotnull("event_id")
    return (
        staging.filter_valid_deliveries(staging.parse(raw, columns=()))
        .select("event_id", *staging.DELIVERY_SORT_KEY, cell.alias("cell"))
        .groupingSets([["cell"], ["event_id"]], "cell", "event_id")
        .agg(
            count("*").alias("rows"),
            min_by("cell", struct(*staging.DELIVERY_SORT_KEY)).alias("first"),
        )
        .groupBy("first.load_date", "first.delay_band")
        .agg(
            F.sum(when(~of_event, col("rows"))).alias("deliveries"),
            count_if(of_event).alias("first_deliveries"),
        )
        .withColumn(
            "share",
            col("deliveries")
            / F.sum("deliveries").over(Window.partitionBy("load_date")),
        )
    )


def _members(value: Column, parent_name: Column) -> Column:
    """The members of a variant as (parent_name, field_name, value); none unless it is an object."""
    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    named = transform(
        entries,
        lambda entry: struct(
            parent_name.alias("parent_name"),
            entry["key"].alias("field_name"),
            entry["value"].alias("value"),
        ),
    )
    return coalesce(named, array())


def _infer_json_type(value: Column) -> Column:
    kind = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(kind))
        .otherwise("number")
    )


def field_profile(raw: DataFrame) -> DataFrame:
    """Each member name and JSON type in the top two levels of the raw records, with when it was seen.

    Records are first grouped by their shape, and only one example of each shape is taken apart.
    """
    parsed = records.with_variant(raw, "event_data", "record")
    shapes = parsed.groupBy(schema_of_variant("record")).agg(
        F.first("record").alias("example"), count("*").alias("rows"), *_load_span()
    )
    top_level = shapes.withColumn(
        "top", explode(_members(col("example"), lit(None).cast("string")))
    )
    both_levels = array_prepend(
        _members(col("top.value"), col("top.field_name")), col("top")
    )
    return (
        top_level.withColumn("field", explode(both_levels))
        .groupBy(
            "field.parent_name",
            "field.field_name",
            _infer_json_type(col("field.value")).alias("json_type"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            *_load_span("first_loaded_at", "last_loaded_at"),
        )
    )
