"""Jobs on wide rows shuffle only keys and changed rows, not the full dataset. All events here are synthetic."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, timestamp_add

from tests.checking import rows_of
from tests.made_up import event, create_df, raw
from tillhouse.extract import get_events_by_monthly_run
from tillhouse.functions import records
from tillhouse.models import marts, staging
from tillhouse.models.catalog import MODELS, Models
from tillhouse.operators import sieve
from tillhouse.plans import build, incremental, raw_progress
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.raw_load import RawLoader
from tillhouse.quality.keys import check_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import format_open_partition_name

NOON = datetime(2026, 2, 10, 12)
DAY = timedelta(days=1)
FULL_HISTORY = format_open_partition_name(date.max)
# 1,024 characters that a shuffle can't compress.
PADDING_EXPR = (
    f"concat({', '.join(f"sha2(concat(id, '-{salt}'), 512)" for salt in range(8))})"
)


@pytest.fixture(scope="module")
def numbers(spark):
    cores = spark.sparkContext.defaultParallelism
    return spark.range(4000 * cores, numPartitions=cores)


@pytest.fixture(scope="module")
def views(numbers):
    """A single raw batch of product view events, each padded with a long email."""
    record_expr = f"""to_json(named_struct(
        'event_id', concat('e', id), 'session_id', concat('v', id div 10), 'event_type', 'product_view',
        'event_timestamp', '{NOON.isoformat()}',
        'customer', named_struct('customer_id', concat('c', id % 100), 'email', {PADDING_EXPR})))"""
    lineage_exprs = ("concat('file', id div 100)", "id", f"timestamp_ntz'{NOON}'")
    return materialize(
        numbers.selectExpr(record_expr, *lineage_exprs).toDF(
            "event_data", *staging.RAW_KEY, "loaded_at"
        )
    )


@pytest.fixture(scope="module")
def deliveries(views):
    return materialize(staging.filter_valid_deliveries(staging.parse(views)))


@pytest.fixture
def shuffled_share(spark, numbers, configure):
    """Return a callable measuring the test's shuffle bytes as a fraction of the total ``PADDING_EXPR`` size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = [
        Path(name)
        for name in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files)) / (
        1024 * numbers.count()
    )


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(300).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 300, 10).selectExpr("int(nullif(id, 0)) AS key")
    candidate_rows, unmatched_rows = map(rows_of, sieve.split_by_keys(df, keys_df))
    assert set(rows_of(keys_df)) <= set(candidate_rows)
    assert (
        len(candidate_rows) + len(unmatched_rows)
        == len({*candidate_rows, *unmatched_rows})
        == 300
    )


def test_erasure_and_rebuild_do_not_shuffle_full_records(
    spark, warehouse, views, shuffled_share
):
    table = RawLoader(warehouse).table()
    referencing_event = {
        **event("gift", customer="c2"),
        "recipient": {"customer_id": "c1"},
    }
    table.append(
        views.filter("file_row_number % 100 != 2 OR file_row_number < 300"),
        partition=FULL_HISTORY,
    )
    table.append(raw(spark, [referencing_event]), partition=FULL_HISTORY)
    count_before = table.read().count()
    build.full_rebuild(table, warehouse, NOON)
    requests_df = create_df(
        spark, [("DELETE", "c1")], "http_method string, customer_id string"
    )
    report_df = erase_customers(warehouse, requests_df, NOON).report
    assert shuffled_share() < 0.3
    counts_after = dict(rows_of(report_df, "table_name", "rows_after"))
    assert (
        counts_after["raw_events"]
        == counts_after["stg_events"]
        == count_before - views.count() // 100 - 1
    )
    assert (
        MODELS["stg_events"]
        .table(warehouse)
        .read()
        .filter("customer_id = 'c2'")
        .count()
        == 3
    )


def test_events_by_monthly_run_does_not_shuffle_unique_events(
    deliveries, shuffled_share
):
    events_by_run = get_events_by_monthly_run(deliveries)
    assert shuffled_share() < 0.3
    assert [events_df.count() for events_df in events_by_run.values()] == [
        0,
        0,
        deliveries.count(),
    ]


def test_merge_without_lookback_does_not_shuffle_processed_or_unchanged_rows(
    spark, warehouse, views, shuffled_share
):
    table = RawLoader(warehouse).table()
    for run_at, batch_df in (
        (NOON, views),
        (NOON + DAY, raw(spark, [event("e7"), event("new")], NOON + DAY)),
    ):
        table.append(batch_df, partition=FULL_HISTORY)
        incremental.stage_raw_table(warehouse, table, run_at, lookback=None)
    assert shuffled_share() < 0.3
    staged_df = MODELS["stg_events"].table(warehouse).read()
    assert rows_of(staged_df.filter(staging.is_fulfilment()), "event_id") == [
        ("e7",),
        ("new",),
    ]
    assert staged_df.count() == views.count() + 1


def test_missing_number_does_not_reparse_record(spark):
    texts_df = materialize(
        create_df(spark, [(None,), ("12.5",), ("n/a",)], "text string")
    )
    record_col = raise_error(lit("the record was read again")).cast("string")
    number_col = records.parse_number(col("text"), record_col, lit("$.order.tax"))
    assert rows_of(texts_df.select("text", number_col)) == [
        (None, None),
        ("12.5", 12.5),
        ("n/a", None),
    ]


def test_deduplication_shuffles_only_duplicate_events(
    spark, deliveries, shuffled_share
):
    correction_df = staging.filter_valid_deliveries(
        staging.parse(raw(spark, [event("e7")], NOON + DAY))
    )
    latest_df = materialize(
        staging.deduplicate_stored_events(deliveries.union(correction_df))
    )
    assert shuffled_share() < 0.3
    assert rows_of(latest_df.filter("event_id = 'e7'"), "event_type") == [
        ("order_fulfilled",)
    ]
    assert latest_df.count() == deliveries.count()


def test_fct_orders_does_not_shuffle_sessions_without_sales(
    spark, deliveries, shuffled_share
):
    sale_df = staging.filter_valid_deliveries(
        staging.parse(raw(spark, [event("sale", NOON + DAY, session="v0")]))
    )
    events_df = deliveries.withColumn(
        "acquisition_channel", col("customer_email")
    ).union(sale_df)
    channels = rows_of(marts.fct_orders(events_df), "acquisition_channel")
    assert shuffled_share() < 0.02
    assert channels == rows_of(deliveries.filter("event_id = 'e0'"), "customer_email")


def test_merge_with_lookback_does_not_shuffle_unchanged_rows(
    spark, warehouse, deliveries, shuffled_share
):
    incremental.merge_staging(warehouse, deliveries, NOON)
    correction_df = staging.filter_valid_deliveries(
        staging.parse(raw(spark, [event("e7")], NOON + DAY))
    )
    incremental.merge_staging(warehouse, correction_df, NOON + DAY)
    assert shuffled_share() < 0.3
    run_counts_df = (
        MODELS["stg_events"].table(warehouse).read().groupBy("updated_at").count()
    )
    assert rows_of(run_counts_df) == [(NOON, deliveries.count() - 1), (NOON + DAY, 1)]


def test_key_check_shuffles_full_keys_only_for_candidate_violations(
    spark, warehouse, views, numbers, shuffled_share
):
    RawLoader(warehouse).table().append(views, partition=FULL_HISTORY)
    invalid_keys_df = create_df(
        spark, [("twice",), ("twice",), (None,)], "event_id string"
    )
    warehouse.table("staging", "stg_events").replace(
        invalid_keys_df.union(numbers.selectExpr(PADDING_EXPR))
    )
    report_df = check_keys(warehouse)
    assert shuffled_share() < 0.3
    violations = rows_of(
        report_df, "table_name", "null_key_rows", "repeated_keys", "surplus_rows"
    )
    assert violations == [("raw_events", 0, 0, 0), ("stg_events", 1, 1, 1)]


def test_read_new_rows_shuffles_only_rows_appended_to_partition(
    spark, warehouse, views, shuffled_share
):
    table = RawLoader(warehouse).table()
    late_df = raw(spark, [event("late", NOON - 40 * DAY)], NOON + DAY)
    table.append(views, partition=FULL_HISTORY)
    checkpoint = raw_progress.record(warehouse, table, table.read())
    table.append(late_df, partition=FULL_HISTORY)
    assert rows_of(raw_progress.read_new_rows(warehouse, table, checkpoint)) == rows_of(
        late_df
    )
    assert shuffled_share() < 0.3


def test_adding_column_does_not_shuffle_existing_rows(
    spark, warehouse, deliveries, shuffled_share
):
    incremental.merge_staging(warehouse, deliveries, NOON)
    correction_df = staging.parse(
        raw(spark, [event("e7", campaign="spring")], NOON + DAY),
        extra=staging.CAMPAIGN_COLUMNS,
    )
    incremental.merge_staging(
        warehouse,
        staging.filter_valid_deliveries(correction_df),
        NOON + DAY,
        extra=staging.CAMPAIGN_COLUMNS,
    )
    assert shuffled_share() < 0.3
    campaign_counts_df = (
        MODELS["stg_events"].table(warehouse).read().groupBy("campaign").count()
    )
    assert rows_of(campaign_counts_df) == [
        (None, deliveries.count() - 1),
        ("spring", 1),
    ]


def test_write_keeps_colocated_rows_in_place_and_repartitions_late_rows(
    warehouse, deliveries, shuffled_share
):
    event_at_col = expr(
        "IF(file_row_number % 50 = 0, event_at - INTERVAL 9 DAYS, event_at)"
    )
    table = MODELS["stg_events"].table(warehouse)
    row_count = deliveries.count()
    table.replace(deliveries.withColumn("event_at", event_at_col))
    assert shuffled_share() < 0.3
    daily_counts_df = table.read_with_partition().groupBy("part").count()
    assert rows_of(daily_counts_df) == [
        ("2026-02-01", row_count // 50),
        ("2026-02-10", row_count - row_count // 50),
    ]
    assert len(table.read({"2026-02-01"}).inputFiles()) == 1


def test_in_place_write_scans_partition_layout_once(spark, warehouse, numbers):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    days_df = numbers.select(lit(NOON.date()).alias("day")).mapInArrow(
        count_rows, "day date"
    )
    warehouse.table("layer", "things", "day", arrived_at="day").replace(days_df)
    # The other two scans select the rows to repartition and the rows to write in place.
    assert rows_read.value == 3 * numbers.count()


def test_merge_without_lookback_does_not_recompute_join_on_write(
    spark, warehouse, deliveries, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    incremental.merge_staging(warehouse, deliveries, NOON)
    original_swap = Table.swap

    def explain_and_swap(table, dropped, rows, *args, **kwargs):
        rows.explain()
        original_swap(table, dropped, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "swap", explain_and_swap)
    # Saturate the key filter so it returns false positives, which the merge must preserve.
    monkeypatch.setattr(sieve, "WORDS", 1)
    corrected_ids = [f"e{i}" for i in range(10, 40)]
    incoming_df = raw(spark, list(map(event, corrected_ids)), NOON + DAY).union(
        raw(spark, [event("e7")], NOON - DAY)
    )
    events_df = incremental.build_staged_events(
        staging.filter_valid_deliveries(staging.parse(incoming_df)), NOON + DAY
    )
    incremental.merge_later_deliveries(warehouse, events_df, NOON + DAY)
    assert "SortMergeJoin" not in capsys.readouterr().out
    staged_df = MODELS["stg_events"].table(warehouse).read()
    assert rows_of(staged_df.filter(staging.is_fulfilment()), "event_id") == [
        (event_id,) for event_id in corrected_ids
    ]
    assert staged_df.count() == deliveries.count()


def test_json_string_is_not_parsed_as_items_array_regardless_of_escaping(spark):
    expected_by_input = {
        '[{"a":"[b"}]': '[{"a":"[b"}]',
        '"[{}]"': '"[{}]"',
        r'"[{\"a\":1}]"': r'"[{\"a\":1}]"',
        r'"[{\u0022a\u0022:1}]"': r'"[{\"a\":1}]"',
    }
    rows = [
        (f'{{"order":{{"items":{items_json}}}}}', items_json, 1, NOON)
        for items_json in expected_by_input
    ]
    parsed_df = staging.parse(create_df(spark, rows, staging.RAW_SCHEMA))
    assert (
        dict(rows_of(parsed_df, "source_file", staging.ITEMS_COLUMN))
        == expected_by_input
    )


def test_late_rows_are_not_shuffled_when_task_already_writes_their_partition(
    warehouse, deliveries, shuffled_share
):
    staggered_loaded_at = timestamp_add(
        "DAY", (col("file_row_number") % 40).cast("int"), col("loaded_at")
    )
    table = MODELS["stg_events"].table(warehouse)
    table.replace(deliveries.withColumn("loaded_at", staggered_loaded_at))
    assert shuffled_share() < 0.3
    assert table.read().count() == deliveries.count()
    assert len(table.read().inputFiles()) <= len(deliveries.inputFiles())


@pytest.mark.parametrize("name", ["analytics_orders", "analytics_order_items"])
def test_wide_tables_add_calendar_columns_after_last_shuffle(
    spark, warehouse, name, monkeypatch, capsys
):
    order = {
        "order_id": "o1",
        "total_amount": 12.0,
        "items": [{"product": {"price": 3.0}, "quantity": 2}],
    }
    build.full_rebuild(raw(spark, [{**event("sale"), "order": order}]), warehouse, NOON)
    model_df = Models.stored_in(warehouse, NOON.date()).compute(name)
    original_write = Table._write_partitions

    def explain_and_write(table, df, output_dir):
        df.explain("formatted")
        original_write(table, df, output_dir)

    monkeypatch.setattr(Table, "_write_partitions", explain_and_write)
    build.write_model(warehouse, name, model_df, NOON)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "order_year" in columns for columns in exchange_inputs
    )
    assert rows_of(MODELS[name].table(warehouse).read()) == rows_of(model_df) != []
