"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.checking import get_final_plan
from tillhouse.catalog import REPORTS
from tillhouse.extract import NOW, TODAY, Extract
from tillhouse.models import analytics, marts, staging
from tillhouse.models.catalog import Models
from tillhouse.operators import running
from tillhouse.plans import build
from tillhouse.reports import journeys
from tillhouse.reports.products import product_performance
from tillhouse.serving.lookups import ENDPOINTS, look_up_keys
from tillhouse.sources.scratch import materialize

ROWS = 30_000


@pytest.fixture(scope="module")
def built(spark, odd_extract):
    extract = Extract(spark, odd_extract)
    warehouse = extract.new_warehouse()
    build.full_rebuild(extract.raw_events, warehouse, NOW, staging.CAMPAIGN_COLUMNS)
    return warehouse


@pytest.fixture(scope="module")
def stored(built) -> Models:
    return Models.stored_in(built, TODAY)


@pytest.fixture(scope="module")
def skewed_events(spark):
    """Fulfilment events, a third of which belong to a single customer and session."""
    skewed_key = expr("IF(id % 3 = 0, 'hot', md5(string(id)))")
    columns = {
        name: lit(None).cast(data_type)
        for name, (_, data_type) in staging.FIELDS.items()
    }
    columns |= {
        "event_id": expr("string(id)"),
        "order_id": expr("sha2(string(id), 512)"),
    }
    columns |= {
        "session_id": skewed_key,
        "customer_id": skewed_key,
        "event_type": lit("order_fulfilled"),
    }
    return materialize(
        spark.range(ROWS, numPartitions=8).withColumns(columns).drop("id")
    )


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so the test data is planned like a large table."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_hot_session_key_triggers_skew_join(skewed_events, as_if_large, capsys):
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        marts.fct_orders(skewed_events), capsys
    )


def test_hot_customer_key_triggers_skew_join(skewed_events, as_if_large, capsys):
    orders_df = materialize(marts.fct_orders(skewed_events))
    wide_df = analytics.wide_orders(
        orders_df, marts.dim_customers(skewed_events, TODAY)
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        wide_df.select("order_id", "customer_segment"), capsys
    )


def test_row_number_distributes_hot_key_across_tasks(skewed_events, as_if_large):
    measures = {"number": running.row_number()}
    numbered_df = running.with_running_measures(
        skewed_events, measures, group=["customer_id"], order=["event_id"]
    )
    tasks_df = materialize(
        numbered_df.select(
            "customer_id", "order_id", "number", spark_partition_id().alias("task")
        )
    )
    hot_key_counts = [
        count
        for _, count in tasks_df.filter("customer_id = 'hot'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_duplicate_order_ids_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(1_000_000).withColumn("order_id", lit("o"))
    orders_df = duplicates_df.selectExpr(
        "order_id", "'c' AS customer_id", "timestamp_ntz'2026-01-01' AS ordered_at"
    )
    string_cols = ("product_id", "product_name", "category")
    numeric_cols = ("unit_price", "quantity", "line_item_revenue")
    order_items_df = duplicates_df.withColumns(
        dict.fromkeys(string_cols, lit("p")) | dict.fromkeys(numeric_cols, lit(1))
    )
    assert product_performance(orders_df, order_items_df).select(
        "orders", "units"
    ).collect() == [(1, 10**12)]


def test_duplicate_events_are_dropped_before_shuffle(spark, odd_extract, capsys):
    plan = get_final_plan(Extract(spark, odd_extract).events(["event_type"]), capsys)
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("FileScan") == 1 and "first_name" not in plan


def test_fct_order_items_prunes_columns_and_pushes_down_filter_without_shuffle(
    stored, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(stored.compute("fct_order_items"), capsys)
    assert "EqualTo(event_type,order_fulfilled)" in plan and "Exchange" not in plan
    assert (
        "ReadSchema: struct<event_type:string,order_id:string,sold_lines:array<" in plan
        and "from_json" not in plan
    )


def test_line_item_values_are_parsed_only_when_selected(stored, capsys):
    order_items_df = stored["int_order_items_flattened"]
    assert "RLIKE" in get_final_plan(order_items_df.select("unit_price"), capsys)
    assert "RLIKE" not in get_final_plan(order_items_df.groupBy().count(), capsys)


def test_single_day_lookup_scans_one_partition(built):
    results_df = look_up_keys(built, "sales", ["2026-01-30", "no date"])
    assert {path.split("/")[-2] for path in results_df.inputFiles()} == {
        "part=2026-01-30"
    }
    assert sorted(row.status for row in results_df.collect()) == ["bad_date", "ok"]


@pytest.mark.parametrize("endpoint", ["orders", "customers"])
def test_wide_tables_are_sorted_by_their_lookup_key(stored, endpoint):
    name, key, _ = ENDPOINTS[endpoint]
    for path in stored[name].inputFiles():
        keys = (
            pq.ParquetFile(urlparse(path).path).read([key])[key].drop_null().to_pylist()
        )
        assert keys == sorted(keys)


def test_conversion_funnel_joins_each_step_once(stored, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(journeys, "materialize", explain_and_materialize)
    journeys.conversion_funnel(stored["stg_events"]).explain()
    assert capsys.readouterr().out.count("Join ") == len(journeys.FUNNEL_STEPS) - 1


def test_lookup_keys_are_pushed_down_to_scan(built, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    look_up_keys(built, "orders", ["o7"]).explain()
    assert "EqualTo(order_id,o7)" in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_stored_models_use_only_equi_joins_and_no_python_udfs(
    stored, name, capsys
):
    stored.feed(REPORTS[name]).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
