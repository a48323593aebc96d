"""Query entry points that compute reports from an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import (
    CUSTOMER_FIELDS,
    FACT_FIELDS,
    LINE_FIELDS,
    MODEL_FIELDS,
    MONTHLY_RUNS,
    ORDER_FIELDS,
    TODAY,
    WIDE_ORDER_FIELDS,
    Extract,
    get_events_by_monthly_run,
)
from tillhouse.models import analytics, intermediate, marts, staging
from tillhouse.plans.queries import order_snapshot_any_change
from tillhouse.reports import (
    attribution,
    baskets,
    customers,
    estimates,
    finance,
    identity,
    journeys,
    products,
    sales,
)
from tillhouse.sources.scratch import materialize


def _wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).models(WIDE_ORDER_FIELDS)["analytics_orders"]


def _wide_orders_without_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build wide orders without channel and device, the only columns that depend on non-fulfilment events."""
    models = Extract(spark, data_dir).fulfilment_models(WIDE_ORDER_FIELDS)
    return models["analytics_orders"].drop(*staging.SESSION_ORIGIN_COLUMNS)


def _orders_without_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Extract(spark, data_dir)
        .fulfilment_models(ORDER_FIELDS)["fct_orders"]
        .drop(*staging.SESSION_ORIGIN_COLUMNS)
    )


def _facts_without_origin(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = Extract(spark, data_dir).fulfilment_models(FACT_FIELDS)
    return (
        models["fct_orders"].drop(*staging.SESSION_ORIGIN_COLUMNS),
        models["fct_order_items"],
    )


def _customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir).fulfilment_models(MODEL_FIELDS)[
        "analytics_customer_summary"
    ]


def _fulfilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return intermediate.order_items_flattened(
        Extract(spark, data_dir).fulfilments(LINE_FIELDS)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, order count, average order value and top channel."""
    return sales.daily_sales(
        analytics.valued_orders(
            Extract(spark, data_dir).models(ORDER_FIELDS)["fct_orders"]
        )
    )


def daily_sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily sales anomalies against a trailing four-week baseline."""
    return sales.daily_sales_alerts(_wide_orders_without_origin(spark, data_dir), TODAY)


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by customer segment."""
    return sales.revenue_by_segment(_wide_orders_without_origin(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, orders, customers and revenue by acquisition channel."""
    models = Extract(spark, data_dir).models(WIDE_ORDER_FIELDS)
    return sales.channel_performance(
        models["int_session_events"], models["analytics_orders"]
    )


def first_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly orders from one-time and repeat customers."""
    return sales.first_vs_repeat(_wide_orders_without_origin(spark, data_dir))


def order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day, month and quarter."""
    return sales.order_trends(_wide_orders_without_origin(spark, data_dir))


def order_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by day of week and hour."""
    return sales.order_weekday_hour(_wide_orders_without_origin(spark, data_dir))


def revenue_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, country, channel and device, with all subtotals."""
    return sales.revenue_dashboard_totals(_wide_orders(spark, data_dir))


def snapshot_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue restatements between runs caused by late-arriving orders and corrections."""
    return finance.revenue_restatement(
        order_snapshot_any_change(spark, data_dir), MONTHLY_RUNS
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of repeat fulfilments and cancelled orders."""
    return finance.net_revenue(
        Extract(spark, data_dir).events(["event_type", "order_id", "total_amount"])
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, orders and customers by product."""
    return products.product_performance(*_facts_without_origin(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each day and category."""
    return products.top_products_daily(*_facts_without_origin(spark, data_dir))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales and revenue share by category."""
    return products.category_trends(*_facts_without_origin(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each product sold at a given price."""
    return products.product_price_history(_fulfilled_lines(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with support, confidence and lift."""
    return baskets.basket_pairs(
        marts.fct_order_items(Extract(spark, data_dir).fulfilments(LINE_FIELDS))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products bought together."""
    return baskets.frequent_product_sets(
        marts.fct_order_items(Extract(spark, data_dir).fulfilments(LINE_FIELDS))
    )


def customer_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's purchased categories by spend."""
    return customers.customer_category_affinity(*_facts_without_origin(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate in subsequent months."""
    return customers.cohort_retention(_orders_without_origin(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer by cohort month and first channel."""
    return customers.cohort_lifetime_value(
        Extract(spark, data_dir).models(ORDER_FIELDS)["fct_orders"]
    )


def rfm_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and spend by recency, frequency and monetary score."""
    return customers.rfm_crosstab(_customer_summary(spark, data_dir))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value and assign deciles."""
    return customers.customer_value_deciles(_customer_summary(spark, data_dir))


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add the days since the previous order."""
    return customers.repurchase_intervals(_orders_without_origin(spark, data_dir))


def customer_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email, name and country changes between each customer's consecutive orders."""
    return customers.customer_profile_changes(
        Extract(spark, data_dir).fulfilments(CUSTOMER_FIELDS)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment and activity status transitions between consecutive monthly runs."""
    run_events = get_events_by_monthly_run(
        Extract(spark, data_dir).deliveries(CUSTOMER_FIELDS), staging.is_fulfilment()
    )
    snapshots = {
        run_at.date(): marts.dim_customers(events, run_at.date())
        for run_at, events in run_events.items()
    }
    return customers.segment_migration(snapshots)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids connected by shared emails in events or the account system."""
    extract = Extract(spark, data_dir)
    return identity.customer_identity_groups(
        extract.events(["customer_email"]), extract.read("source_customers")
    )


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion by channel and device."""
    events = Extract(spark, data_dir).events(
        ["event_type", *staging.SESSION_ORIGIN_COLUMNS]
    )
    return journeys.session_conversion(
        intermediate.session_events(events, staging.SESSION_ORIGIN_COLUMNS)
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, orders and revenue by marketing campaign."""
    deliveries = Extract(spark, data_dir).deliveries(
        ["event_type", "total_amount"], staging.CAMPAIGN_COLUMNS
    )
    return journeys.campaign_performance(staging.deduplicate_events(deliveries))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per channel that reach each funnel step from product view to fulfilment."""
    events = (
        Extract(spark, data_dir)
        .events(["event_type", "acquisition_channel"])
        .drop("customer_id")
    )
    return journeys.conversion_funnel(materialize(events))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart abandonment rate for each product."""
    return journeys.cart_abandonment(
        Extract(spark, data_dir).events(["event_type", staging.ITEMS_COLUMN])
    )


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's milestone timestamps from creation to fulfilment or cancellation."""
    return journeys.order_lifecycle(
        Extract(spark, data_dir).events(["event_type", "order_id"])
    )


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order's revenue to the channels of sessions in a 30-day lookback window."""
    models = Extract(spark, data_dir).models(ORDER_FIELDS)
    sessions = intermediate.session_events(
        models["stg_events"], staging.SESSION_ORIGIN_COLUMNS
    )
    return attribution.channel_attribution(
        models["stg_events"], sessions, models["fct_orders"]
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily sessions and daily, weekly and monthly active customers."""
    return estimates.approx_active_customers(
        Extract(spark, data_dir).events(columns=())
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles by month and channel."""
    return estimates.approx_order_value_quantiles(_wide_orders(spark, data_dir))
