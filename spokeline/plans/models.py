"""Predictive jobs: an order rejection model and a weekly demand forecast.

Features are built with DataFrame aggregations; the rejection model is
Spark MLlib's logistic regression, trained on a reproducible hash split and
checked on the held-out part.  The forecast fits a linear trend per product
from sums that Spark aggregates, so no product's history is gathered in one
place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions import null_if_missing, parse_date, parse_double, strip_text, upper_text
from spokeline.operators.measures import order_lines

FEATURES = [
    "lines",
    "units",
    "gross",
    "mean_discount",
    "bad_lines",
    "unknown_products",
    "lead_days",
    "prior_orders",
    "prior_rejected_share",
    "email_invalid",
    "has_phone",
]


def order_features(shop_orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """One row per order id: label (latest status is REJECTED) and features."""
    positioned = shop_orders.select(
        "order_id",
        "customer_id",
        upper_text(strip_text(null_if_missing(F.col("order_status")))).alias("status"),
        parse_date("order_date").alias("ordered"),
        parse_date("required_date").alias("required"),
        F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("pos"),
    ).where(F.col("order_id").isNotNull())
    latest = positioned.groupBy("order_id").agg(
        F.max_by(F.struct("customer_id", "status", "ordered", "required"), "pos").alias("o")
    ).select("order_id", "o.*")

    lines = order_lines(order_items, ("order_id", "product_id"))
    if products is not None:
        known = products.select("product_id").distinct().withColumn("known", F.lit(1))
        lines = lines.join(known, "product_id", "left")
    else:
        lines = lines.withColumn("known", F.lit(1))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("double").alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("gross"),
        F.coalesce(F.avg("disc"), F.lit(0)).cast("double").alias("mean_discount"),
        F.count_if(F.col("qty").isNull() | (F.col("qty") <= 0) | F.col("price").isNull()).cast("double").alias("bad_lines"),
        F.count_if(F.col("known").isNull()).cast("double").alias("unknown_products"),
    )

    month = F.date_trunc("month", F.col("ordered")).cast("date")
    monthly = (
        latest.where(F.col("customer_id").isNotNull() & F.col("ordered").isNotNull())
        .groupBy("customer_id", month.alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "REJECTED").alias("r"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    history = monthly.select(
        "customer_id",
        "m",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("double").alias("prior_orders"),
        F.coalesce(F.sum("r").over(earlier), F.lit(0)).cast("double").alias("prior_rejected"),
    )
    email = strip_text(null_if_missing(F.col("email")))
    people = customers.groupBy("customer_id").agg(
        F.max(F.when(email.contains("@"), 0.0).otherwise(1.0)).alias("email_invalid"),
        F.max(F.when(null_if_missing(F.col("phone")).isNotNull(), 1.0).otherwise(0.0)).alias("has_phone"),
    )
    joined = (
        latest.withColumn("m", month)
        .join(per_order, "order_id", "left")
        .join(history, ["customer_id", "m"], "left")
        .join(people, "customer_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        F.coalesce((F.col("status") == "REJECTED").cast("double"), F.lit(0.0)).alias("label"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("gross", F.lit(0.0)).alias("gross"),
        F.coalesce("mean_discount", F.lit(0.0)).alias("mean_discount"),
        F.coalesce("bad_lines", F.lit(0.0)).alias("bad_lines"),
        F.coalesce("unknown_products", F.lit(0.0)).alias("unknown_products"),
        F.coalesce(F.datediff("required", "ordered").cast("double"), F.lit(0.0)).alias("lead_days"),
        F.coalesce("prior_orders", F.lit(0.0)).alias("prior_orders"),
        F.coalesce(F.col("prior_rejected") / F.when(F.col("prior_orders") > 0, F.col("prior_orders")), F.lit(0.0)).alias(
            "prior_rejected_share"
        ),
        F.coalesce("email_invalid", F.lit(1.0)).alias("email_invalid"),
        F.coalesce("has_phone", F.lit(0.0)).alias("has_phone"),
        # the outcome of pending and processing orders is not known yet
        F.coalesce(F.col("status").isin("COMPLETED", "REJECTED"), F.lit(False)).alias("labeled"),
        (F.pmod(F.xxhash64("order_id", F.lit(7)), F.lit(10)) < 8).alias("train"),
    )


def train_rejection_model(features: DataFrame):
    """Fit the scaling and logistic regression on the training split."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(features.where(F.col("train") & F.col("labeled")))


def held_out_auc(model, features: DataFrame) -> float:
    scored = model.transform(features.where(~F.col("train") & F.col("labeled")))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def score_orders(model, features: DataFrame) -> DataFrame:
    """Rejection probability for every order."""
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "customer_id",
        F.when(F.col("labeled"), F.col("label").cast("boolean")).alias("rejected"),
        vector_to_array("probability")[1].alias("rejection_score"),
        F.when(~F.col("labeled"), "unlabeled").when(F.col("train"), "train").otherwise("held_out").alias("split"),
    )


def weekly_units(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units per (product, week of order date)."""
    weeks = (
        shop_orders.select("order_id", F.date_trunc("week", parse_date("order_date")).cast("date").alias("week"))
        .where(F.col("week").isNotNull())
        .distinct()
    )
    lines = order_items.select("order_id", "product_id", parse_double("quantity").alias("q")).where(
        F.col("product_id").isNotNull()
    )
    return lines.join(weeks, "order_id").groupBy("product_id", "week").agg(F.coalesce(F.sum("q"), F.lit(0.0)).alias("units"))


def demand_forecast(order_items: DataFrame, shop_orders: DataFrame, products: DataFrame, horizon: int = 8) -> DataFrame:
    """Forecast weekly units of every catalog product for the next ``horizon`` weeks.

    Per product, a least-squares line through all complete weeks of order
    history (weeks without sales count as zero) is extended forward and
    floored at zero.  A first or last week that the history covers only in part is
    left out.  The fit needs only sums over the weeks, so each product is a small
    aggregate, however much it sells.  Without one complete week there is no
    forecast.
    """
    day = parse_date("order_date")
    span = shop_orders.agg(
        F.date_trunc("week", F.date_add(F.min(day), 6)).cast("date").alias("first"),
        F.date_sub(F.date_trunc("week", F.date_add(F.max(day), 1)).cast("date"), 7).alias("last"),
    ).first()
    n = float(max((span["last"] - span["first"]).days // 7 + 1, 0)) if span["first"] else 0.0
    catalog = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    weekly = weekly_units(order_items, shop_orders).where(F.col("week").between(F.lit(span["first"]), F.lit(span["last"])))
    x = (F.datediff(F.col("week"), F.lit(span["first"])) / 7).cast("double")
    sums = weekly.groupBy("product_id").agg(F.sum("units").alias("sy"), F.sum(x * F.col("units")).alias("sxy"))
    sums = catalog.join(sums, "product_id", "left").fillna(0.0, ["sy", "sxy"])
    sx = n * (n - 1) / 2
    spread = n * (n - 1) * n * (2 * n - 1) / 6 - sx * sx
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(spread) if spread else F.lit(0.0)
    fitted = sums.select("product_id", "sy", slope.alias("b")).withColumn("a", (F.col("sy") - F.col("b") * F.lit(sx)) / F.lit(max(n, 1.0)))
    ahead = fitted.where(F.lit(n > 0)).select("product_id", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "product_id",
        F.date_add(F.lit(span["last"]), F.col("h") * 7).alias("week_start"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.lit(n - 1) + F.col("h"))).alias("forecast_units"),
    )
