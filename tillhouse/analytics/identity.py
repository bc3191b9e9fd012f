"""Identity resolution: group duplicate customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    when,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Assign each clean customer a group id (the group's minimum customer id) and group size.

    Customers match on phone number, or on birth date and case-insensitive name. Matches are
    transitive, so each group is a connected component. Placeholder phone numbers (one repeated
    digit) and empty names are excluded from matching.
    """
    phone = col("phone_number")
    name = col("customer_name")
    match_keys = array(
        when(~phone.rlike(r"\A(\d)\1*\z"), phone),
        when(name != "", concat(col("dob").cast("string"), lit(" "), lower(name))),
    )
    keyed_df = materialize(
        customers_df.select("customer_id", array_compact(match_keys).alias("traits"))
    )

    # Edges to the minimum id per match key give the same components as edges between all pairs.
    exploded_df = keyed_df.select("customer_id", explode("traits").alias("trait"))
    key_stats_df = exploded_df.groupBy("trait").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("holders")
    )
    edges_df = join_skewed(
        exploded_df, key_stats_df.filter("holders > 1"), "trait"
    ).select("customer_id", "first_id")
    components_df = connected_components(edges_df).toDF("customer_id", "leader_id")

    assignments_df = keyed_df.join(components_df, "customer_id", "left").select(
        "customer_id", coalesce("leader_id", "customer_id").alias("group_id")
    )
    group_sizes_df = components_df.groupBy(col("leader_id").alias("group_id")).count()
    return join_skewed(assignments_df, group_sizes_df, "group_id", "left").select(
        "customer_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )
