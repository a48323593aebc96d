"""Identity resolution: group the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from tillhouse.functions.measures import null_to_zero
from tillhouse.functions.text import normalize_text
from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.components import find_connected_components
from tillhouse.sources.scratch import materialize

GUEST_CUSTOMER_ID = "cust_guest"


def customer_identity_groups(
    stg_events: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Group customer ids transitively connected by shared emails in events or ``accounts`` (customer_id, email).

    Email matching ignores surrounding spaces and ASCII case. The guest id is shared by many people, so it
    is never linked. Each id gets an edge only to the minimum id with the same email, which keeps the edge
    count linear rather than quadratic for widely shared addresses.
    """
    raw_emails = stg_events.select("customer_id", col("customer_email").alias("email"))
    if accounts is not None:
        raw_emails = raw_emails.union(accounts.select("customer_id", "email"))
    normalized_email = nullif(normalize_text("email"), lit(""))
    match_key = when(col("customer_id") != GUEST_CUSTOMER_ID, normalized_email).alias(
        "email"
    )
    emails = materialize(raw_emails.distinct().select("customer_id", match_key))

    bounds = emails.groupBy("email").agg(
        F.min("customer_id").alias("owner"), F.max("customer_id").alias("last_user")
    )
    shared_emails = bounds.filter(col("owner") != col("last_user"))
    edges = skew_safe_join(emails, shared_emails, "email").select(
        "customer_id", "owner"
    )
    components = find_connected_components(edges).toDF("customer_id", "group_id")

    members = (
        emails.select("customer_id").distinct().join(components, "customer_id", "left")
    )
    members = members.withColumn("group_id", coalesce("group_id", "customer_id"))
    non_root_counts = components.groupBy("group_id").count()
    return skew_safe_join(members, non_root_counts, "group_id", "left").select(
        "customer_id", "group_id", (null_to_zero("count") + 1).alias("group_size")
    )
