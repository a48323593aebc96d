"""Test every query against reference SQL or a brute-force implementation on sample, edge-case and empty extracts."""

import json
import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pytest

from tests.checking import DuckDBReference, assert_same_rows, is_json, get_json_text
from tillhouse import plain_sql
from tillhouse.catalog import discover_extract_queries
from tillhouse.extract import LANDED_BY

QUERIES = discover_extract_queries()
# The documented output schema of each query.
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"^- `(\w+)`: (.*)$",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.M,
    )
)


@pytest.fixture(scope="module")
def extracts(samples, odd_extract, empty_extract) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.01"),
        "odd": odd_extract,
        "empty": empty_extract,
    }


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Run the selected queries concurrently ahead of their tests, since one small query leaves most cores idle."""

    def run_query(extract: str, query: str):
        result_df = QUERIES[query](spark, extracts[extract])
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["extract"], case["query"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("extract", ["sample", "odd", "empty"])
def test_query_matches_reference(results, extracts, extract, query):
    dtypes, rows = results[extract, query].result()
    assert ", ".join(map(" ".join, dtypes)) == DOCUMENTED_COLUMNS[query]
    columns = [name for name, _ in dtypes]
    expected = DuckDBReference(extracts[extract])
    if query in plain_sql.definitions():
        check_against_sql(query, columns, rows, expected)
    else:
        CUSTOM_CHECKS[query](rows, expected)


def check_against_sql(query, columns, rows, expected):
    def normalize_row(row):
        return [
            normalize_json(value) if name == "order_items_array" else value
            for name, value in zip(columns, row)
        ]

    expected_columns, expected_rows = expected.result(query)
    assert columns == expected_columns
    assert_same_rows(map(normalize_row, rows), map(normalize_row, expected_rows))


def normalize_json(text):
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def check_raw_load_files(rows, expected):
    assert_same_rows(
        [(*row[:2], normalize_json(row.event_data), *row[3:]) for row in rows],
        [
            (
                source_file,
                row_number,
                normalize_json(text),
                get_json_text(record, "event_id"),
                get_json_text(record, "customer", "first_name"),
            )
            for source_file, row_number, text in expected.loadable_records()
            for record in [json.loads(text)]
        ],
    )


def check_stream_raw_ingest(rows, expected):
    assert_same_rows(
        rows,
        [
            (
                source_file,
                row_number,
                get_json_text(json.loads(text), "event_id"),
                get_json_text(json.loads(text), "event_type"),
            )
            for source_file, row_number, text in expected.loadable_records()
        ],
    )


def check_raw_load_by_column_name(rows, expected):
    def extract_columns(text):
        record = json.loads(text)
        fields = sorted(record.items()) if isinstance(record, dict) else []
        normalized = {
            name.translate(str.maketrans(ascii_uppercase, ascii_lowercase)): value
            for name, value in fields
        }
        top_level_values = [
            get_json_text(normalized, name)
            for name in ("event_id", "session_id", "event_timestamp", "event_type")
        ]
        return (
            *top_level_values,
            get_json_text(normalized, "customer", "customer_id"),
            get_json_text(normalized, "order", "order_id"),
        )

    assert_same_rows(
        rows,
        [
            (source_file, row_number, *extract_columns(text))
            for source_file, row_number, text in expected.loadable_records()
        ],
    )


def get_loaded_files(expected) -> set[str]:
    return {
        source_file
        for (source_file,) in expected.rows("SELECT source_file FROM raw_events")
    }


def load_new_files(expected) -> None:
    loaded_files = get_loaded_files(expected)
    for source_file, row_number, text in expected.loadable_records():
        if source_file not in loaded_files:
            expected.database.execute(
                "INSERT INTO raw_events VALUES (?, ?, ?, ?)",
                [text, source_file, row_number, LANDED_BY],
            )


def check_raw_load_new_files(rows, expected):
    loaded_files = get_loaded_files(expected)
    load_new_files(expected)
    file_stats_sql = "SELECT source_file, count(*), max(file_row_number), max(loaded_at) FROM raw_events GROUP BY 1"
    file_stats = expected.rows(file_stats_sql)
    assert_same_rows(
        rows, [(*stats, stats[0] not in loaded_files) for stats in file_stats]
    )


def check_stg_events_lossless(rows, expected):
    load_new_files(expected)
    expected.store("stg_events")
    columns = "event_id, session_id, event_at, event_type, customer_id, order_id, total_amount"
    assert_same_rows(rows, expected.rows(f"SELECT {columns} FROM stg_events"))


def check_raw_load_report(rows, expected):
    def get_load_result(source_file, records):
        invalid_row_numbers = [
            row_number
            for row_number, text in enumerate(records, 1)
            if not is_json(text)
        ]
        if source_file in loaded_files:
            return "already_loaded", 0, 0, 0, None
        if invalid_row_numbers:
            return (
                "load_failed",
                len(records),
                0,
                len(invalid_row_numbers),
                invalid_row_numbers[0],
            )
        return "loaded", len(records), len(records), 0, None

    loaded_files = get_loaded_files(expected)
    assert_same_rows(
        rows,
        [
            (source_file, *get_load_result(source_file, records))
            for source_file, records in expected.landed_records().items()
        ],
    )


def store_tables_after_second_refresh(expected) -> tuple[str, str]:
    """Upsert into stg_events and dim_customers using delete + insert, and return both table names."""

    def upsert(table, merge_key, changes_sql):
        expected.rows(f"CREATE OR REPLACE TABLE changes AS {changes_sql}")
        expected.rows(
            f"DELETE FROM {table} WHERE {merge_key} IN (SELECT {merge_key} FROM changes)"
        )
        expected.rows(f"INSERT INTO {table} SELECT * FROM changes")

    expected.store("stg_events")
    expected.store("dim_customers")
    load_new_files(expected)
    expected.store("valid_deliveries")
    cutoff = "(SELECT max(event_at) FROM stg_events) - INTERVAL 3 DAY"
    expected.rows(f"DELETE FROM valid_deliveries WHERE event_at <= {cutoff}")
    upsert(
        "stg_events",
        "event_id",
        plain_sql.statement("stg_events", given=["valid_deliveries"]),
    )
    last_run_sql = (
        f"SELECT 3 AS run, TIMESTAMP '{LANDED_BY}' AS run_at, * FROM stg_events"
    )
    expected.rows(f"CREATE TABLE events_by_run AS {last_run_sql}")
    expected.store("dim_customers", table="rebuilt", given=["events_by_run"])
    changed_customers_sql = "FROM rebuilt WHERE last_order_date > ALL (SELECT last_order_date FROM dim_customers)"
    upsert("dim_customers", "customer_id", changed_customers_sql)
    return "stg_events", "dim_customers"


def check_hourly_refresh(rows, expected):
    _, totals = expected.result(
        "full_rebuild", given=store_tables_after_second_refresh(expected)
    )
    assert_same_rows(
        rows,
        totals + expected.rows("SELECT 'raw_events', count(*), NULL FROM raw_events"),
    )


def check_hourly_refresh_restart(rows, expected):
    expected.store(
        "analytics_customer_summary", given=store_tables_after_second_refresh(expected)
    )
    summary = expected.rows(
        "SELECT customer_id, total_orders, total_spent, last_order_date, DATE '2026-03-15' - last_order_date::DATE, "
        "customer_segment, customer_activity_status, favorite_category FROM analytics_customer_summary"
    )
    assert_same_rows(rows, summary)


def check_approx_active_customers(rows, expected):
    expected.store("stg_events")
    daily_activity_sql = "SELECT event_at::DATE, count(DISTINCT session_id), list(customer_id) FROM stg_events GROUP BY 1"
    daily_activity = expected.rows(daily_activity_sql)
    sessions_by_day = {day: count for day, count, _ in daily_activity}
    customers_by_day = {day: ids for day, _, ids in daily_activity}
    assert sorted(row.event_date for row in rows) == sorted(sessions_by_day)
    for day, *estimates in rows:
        active_customers = [
            {
                c
                for offset in range(window_days)
                for c in customers_by_day.get(day - timedelta(offset), [])
            }
            for window_days in (1, 7, 30)
        ]
        assert estimates == pytest.approx(
            [sessions_by_day[day], *map(len, active_customers)], rel=0.03, abs=1
        )


def check_approx_order_value_quantiles(rows, expected):
    expected.store("analytics_orders")
    groups = expected.rows(
        "SELECT date_trunc('month', order_date)::DATE, acquisition_channel, list(total_order_value ORDER BY "
        "total_order_value) FROM analytics_orders WHERE total_order_value IS NOT NULL GROUP BY 1, 2"
    )
    values_by_group = {(month, channel): values for month, channel, values in groups}
    assert Counter(row[:3] for row in rows) == Counter(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for month, channel, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate
                in values_by_group[month, channel][max(min_rank - 1, 0) : max_rank]
            )


def check_rfm_clusters(rows, expected):
    expected.store("analytics_customer_summary")
    rfm_features = expected.rows(
        "SELECT customer_id, days_since_last_order, total_orders, total_spent FROM analytics_customer_summary"
    )
    log_features = [
        (customer, *(math.log1p(max(value, 0)) for value in values))
        for customer, *values in rfm_features
    ]
    assert_same_rows([row[:4] for row in rows], log_features)
    assert {row.cluster_id for row in rows} == set(range(min(5, len(rows))))


def check_repeat_purchase_scores(rows, expected):
    expected.store("fct_orders")
    labeled_customers = expected.rows(
        "SELECT customer_id, count(*) FILTER (past), max(ordered_at) FILTER (past), "
        "bool_or(NOT past AND ordered_at < '2026-03-01') "
        "FROM (SELECT *, ordered_at < '2026-01-01' AS past FROM fct_orders) GROUP BY 1 HAVING bool_or(past)"
    )
    assert_same_rows([row[:4] for row in rows], labeled_customers)
    assert all(0 <= row.score <= 1 for row in rows)


def check_product_recommendations(rows, expected):
    """Score every unpurchased product for each customer and compare the top ten with the recommendations."""
    expected.store("analytics_order_items")
    products_by_customer = defaultdict(set)
    categories_by_product = defaultdict(list)
    for customer, product, category in expected.rows(
        "SELECT customer_id, product_id, min(category) FROM analytics_order_items "
        "WHERE product_id IS NOT NULL AND ordered_at < '2026-01-01' GROUP BY ALL"
    ):
        products_by_customer[customer].add(product)
        categories_by_product[product].append(category)
    buyer_counts = {
        product: len(categories)
        for product, categories in categories_by_product.items()
    }
    modal_category = {
        product: min(
            set(categories) - {None},
            key=lambda name: (-categories.count(name), name),
            default=None,
        )
        for product, categories in categories_by_product.items()
    }
    category_totals = Counter(
        modal_category[product]
        for products in products_by_customer.values()
        for product in products
    )

    recs_by_customer = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.recommendation_rank):
        recs_by_customer[row.customer_id].append(row)
    assert set(recs_by_customer) <= set(products_by_customer)
    for customer, products in products_by_customer.items():
        category_counts = Counter(modal_category[product] for product in products)
        affinity = {
            name: (
                category_counts[name] + category_totals[name] / category_totals.total()
            )
            / (len(products) + 1)
            for name in category_totals
        }
        scores = {
            candidate: affinity[modal_category[candidate]]
            * buyer_counts[candidate]
            / category_totals[modal_category[candidate]]
            for candidate in buyer_counts.keys() - products
        }
        top_scores, recs = (
            sorted(scores.values(), reverse=True)[:10],
            recs_by_customer[customer],
        )
        assert [rec.recommendation_rank for rec in recs] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({rec.product_id for rec in recs}) == len(top_scores)
        assert [rec.score for rec in recs] == pytest.approx(top_scores)
        assert [scores[rec.product_id] for rec in recs] == pytest.approx(top_scores)


def check_lifetime_value_forecast(rows, expected):
    expected.store("fct_orders")
    historical_totals = expected.rows(
        "SELECT customer_id, count(*), coalesce(sum(revenue), 0) FROM fct_orders "
        "WHERE ordered_at < '2026-03-01' GROUP BY 1"
    )
    assert_same_rows([row[:3] for row in rows], historical_totals)
    for row in rows:
        assert 0 <= row.probability_active <= 1
        assert (
            0 <= row.revenue_in_horizon < math.inf
            and 0 <= row.remaining_revenue < math.inf
        )
        assert row.lifetime_value == pytest.approx(
            row.past_revenue + row.remaining_revenue
        )


def check_customer_erasure(rows, expected):
    def get_row_counts(*table_names):
        return [(name, len(expected.result(name)[1]), None) for name in table_names]

    def get_table_totals():
        raw_totals = expected.rows(
            "SELECT 'raw_events', count(*), NULL FROM raw_events"
        )
        return (
            raw_totals
            + get_row_counts("stg_events_quarantine")
            + sorted(expected.result("full_rebuild")[1])
        )

    def references_erased_customer(text):
        normalized_text = re.sub('"customer_id" *: *"', '"customer_id":"', text or "")
        customer_id = (
            get_json_text(json.loads(text), "customer", "customer_id")
            if is_json(text)
            else None
        )
        return customer_id in erased_ids or any(
            f'"customer_id":"{erased_id}"' in normalized_text
            for erased_id in erased_ids
        )

    requests = expected.rows("SELECT customer_id, http_method FROM customer_requests")
    erased_ids = {customer_id for customer_id, method in requests if method == "DELETE"}
    totals_before = get_table_totals()
    snapshot_customer_ids = [
        version[2] for version in expected.result("order_snapshot")[1]
    ]
    records = expected.rows("SELECT rowid, event_data FROM raw_events")
    row_ids_to_delete = [
        row_id for row_id, text in records if references_erased_customer(text)
    ]
    expected.database.execute(
        "DELETE FROM raw_events WHERE rowid IN (SELECT unnest(?::BIGINT[]))",
        [row_ids_to_delete],
    )
    table_totals = [
        (name, count, *after[1:])
        for (name, count, _), after in zip(
            totals_before, get_table_totals(), strict=True
        )
    ]
    assert_same_rows(
        rows,
        [
            *table_totals,
            (
                "order_snapshot",
                len(snapshot_customer_ids),
                sum(
                    customer_id not in erased_ids
                    for customer_id in snapshot_customer_ids
                ),
                None,
            ),
        ],
    )


def check_quarantine_replay(rows, expected):
    def repair_record(text):
        record = json.loads(text) if is_json(text) else None
        record = record[0] if isinstance(record, list) and len(record) == 1 else record
        is_object = isinstance(record, dict)
        return (
            json.dumps({name.lower(): record[name] for name in sorted(record)})
            if is_object
            else text
        )

    expected.store("stg_events")
    expected.store("stg_events_quarantine")
    for *key, text in expected.rows(
        "SELECT source_file, file_row_number, event_data FROM stg_events_quarantine"
    ):
        update_sql = "UPDATE raw_events SET event_data = ? WHERE source_file = ? AND file_row_number = ?"
        expected.database.execute(update_sql, [repair_record(text), *key])
    expected.store("judged_raw_rows")
    expected.store("valid_deliveries")
    outcomes_sql = """
        SELECT source_file, file_row_number, CASE
            WHEN judged.reason IS NOT NULL THEN 'still_invalid'
            WHEN good.delivery < (SELECT max(delivery) FROM valid_deliveries WHERE event_id = good.event_id)
                THEN 'superseded'
            WHEN good.event_id IN (SELECT event_id FROM stg_events) THEN 'replaced'
            ELSE 'inserted'
        END, judged.reason, good.event_id, good.event_at, good.event_type, good.customer_id, good.total_amount
        FROM stg_events_quarantine
        JOIN judged_raw_rows judged USING (source_file, file_row_number)
        LEFT JOIN valid_deliveries good USING (source_file, file_row_number)
    """
    assert_same_rows(rows, expected.rows(outcomes_sql))


CUSTOM_CHECKS = {
    "customer_erasure": check_customer_erasure,
    "quarantine_replay": check_quarantine_replay,
    "raw_load_files": check_raw_load_files,
    "raw_load_by_column_name": check_raw_load_by_column_name,
    "raw_load_new_files": check_raw_load_new_files,
    "raw_load_report": check_raw_load_report,
    "stg_events_lossless": check_stg_events_lossless,
    "hourly_refresh": check_hourly_refresh,
    "hourly_refresh_restart": check_hourly_refresh_restart,
    "approx_active_customers": check_approx_active_customers,
    "approx_order_value_quantiles": check_approx_order_value_quantiles,
    "rfm_clusters": check_rfm_clusters,
    "repeat_purchase_scores": check_repeat_purchase_scores,
    "product_recommendations": check_product_recommendations,
    "lifetime_value_forecast": check_lifetime_value_forecast,
}
