"""Customer identity resolution and the staff reporting hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.functions import lower_text, null_if_missing, strip_text, title_text
from spokeline.operators.graph import ancestor_paths, connected_components, follow_to_end


def normalized_email(c) -> F.Column:
    e = lower_text(strip_text(null_if_missing(c)))
    return F.when(e.contains("@"), e)


def normalized_phone(c) -> F.Column:
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id -> cluster_id (smallest id in the cluster) and cluster_size.

    Ids are linked when any of their rows share a normalised email or phone;
    clusters are the connected components of those links.
    """
    ids = customers.select(F.col("customer_id").alias("node")).where(F.col("node").isNotNull())
    memberships = customers.select(
        F.col("customer_id").alias("node"),
        F.explode(
            F.array(
                F.concat(F.lit("e:"), normalized_email(F.col("email"))),
                F.concat(F.lit("p:"), normalized_phone(F.col("phone"))),
            )
        ).alias("grp"),
    ).where(F.col("node").isNotNull())
    components = connected_components(memberships, ids)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long").alias("cluster_size"),
    )


def golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One cleaned record per identity cluster.

    Each field comes from the member with the smallest customer_id holding
    a non-missing value; ties within that id go to the smallest value.
    """
    fields = {
        "first_name": lambda c: title_text(strip_text(c)),
        "last_name": lambda c: title_text(strip_text(c)),
        "email": lambda c: lower_text(strip_text(c)),
        "phone": lambda c: strip_text(c),
    }
    rows = customers.join(clusters, "customer_id")
    aggs = [F.max("cluster_size").alias("member_count")]
    for name, clean in fields.items():
        raw = null_if_missing(F.col(name))
        pick = F.when(raw.isNotNull(), F.struct(F.col("customer_id").alias("id"), clean(raw).alias("v")))
        aggs.append(F.min(pick).getField("v").alias(name))
    return rows.groupBy("cluster_id").agg(*aggs)


def reporting_chain(staffs: DataFrame) -> DataFrame:
    """Per staff member: top manager reached, steps taken, and outcome top, broken or cycle."""
    links = staffs.select(F.col("staff_id").alias("node"), F.col("manager_id").alias("parent")).where(
        F.col("node").isNotNull()
    )
    ends = follow_to_end(links)
    return ends.select(
        F.col("node").alias("staff_id"),
        F.col("end").alias("top_manager_id"),
        F.col("steps").cast("int").alias("depth"),
        "outcome",
    )


def span_of_control(staffs: DataFrame) -> DataFrame:
    """Per manager: direct reports and everyone below through any number of links."""
    links = staffs.select(F.col("staff_id").alias("node"), F.col("manager_id").alias("parent")).where(
        F.col("node").isNotNull()
    )
    ids = links.select(F.col("node").alias("staff_id")).distinct()
    direct = (
        links.where(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("staff_id"))
        .agg(F.count_distinct("node").alias("direct_reports"))
        .join(ids, "staff_id", "left_semi")
    )
    below = (
        ancestor_paths(links)
        .where(F.col("node") != F.col("ancestor"))
        .groupBy(F.col("ancestor").alias("staff_id"))
        .agg(F.count_distinct("node").alias("total_reports"))
    )
    return direct.join(below, "staff_id", "left").select(
        "staff_id",
        F.col("direct_reports").cast("long").alias("direct_reports"),
        F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
    )
