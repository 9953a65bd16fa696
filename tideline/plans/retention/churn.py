"""Churn risk: the probability that a customer passes 90 days without an order.

Training examples are (user, snapshot) pairs at the first day of every month:
features describe the user's orders before the snapshot (recency, frequency,
revenue, tenure, share of box orders, subscription activity) and the label
says whether no order followed within 90 days.  Each order is expanded into
the snapshots it informs (the months after it, and the snapshots whose
90-day window contains it), so no join between orders and snapshots is
needed.  A logistic regression (Spark ML, fitted across the cluster) is
trained on older snapshots and evaluated on the latest labelled ones; the
model then scores every customer at ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import lit_date
from tideline.plans.customers.subscriptions import active_box_states
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items
from tideline.plans.retention.history import dated_allocation
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources

FEATURES = ("recency", "orders", "log_revenue", "tenure", "box_share", "subscriber")
HOLDOUT_SNAPSHOTS = 3


def user_orders(allocation: DataFrame) -> DataFrame:
    """One row per (user, order): its date, revenue and whether it had a box."""
    rows = allocation.where(F.col("user_id").isNotNull() & F.col("sale_date").isNotNull())
    return rows.groupBy("user_id", "order_id").agg(
        F.min("sale_date").alias("day"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents"),
        F.max((F.col("sale_type") == "box").cast("int")).alias("box"))


def snapshot_features(orders: DataFrame, last_snapshot: dt.date) -> DataFrame:
    """Features per (user, snapshot) from the orders strictly before it."""
    first = F.add_months(F.trunc(F.col("day"), "month"), 1)
    exploded = orders.where(F.col("day") < lit_date(last_snapshot)).select(
        "*", F.explode(F.sequence(first, lit_date(last_snapshot), F.expr("INTERVAL 1 MONTH"))).alias("snapshot"))
    per = exploded.groupBy("user_id", "snapshot").agg(
        F.max("day").alias("last_day"), F.min("day").alias("first_day"), F.count(F.lit(1)).alias("orders"),
        F.sum("cents").alias("cents"), F.avg("box").alias("box_share"))
    return per.select(
        "user_id", "snapshot", F.datediff("snapshot", "last_day").cast("double").alias("recency"),
        F.col("orders").cast("double").alias("orders"), F.log1p(F.col("cents") / 100).alias("log_revenue"),
        F.datediff("snapshot", "first_day").cast("double").alias("tenure"), F.col("box_share").cast("double"))


def snapshot_labels(orders: DataFrame, window_days: int) -> DataFrame:
    """(user, snapshot) pairs with an order on the snapshot day or within
    ``window_days`` after it (features use only orders strictly before)."""
    # Snapshots s with day - window <= s <= day, i.e. month starts in that range.
    start = F.add_months(F.trunc(F.date_sub(F.col("day"), window_days), "month"), 1)
    start = F.when(F.trunc(F.date_sub(F.col("day"), window_days), "month") == F.date_sub(F.col("day"), window_days),
                   F.trunc(F.date_sub(F.col("day"), window_days), "month")).otherwise(start)
    end = F.trunc(F.col("day"), "month")
    rows = orders.where(start <= end).select(
        "user_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("snapshot"))
    return rows.distinct().withColumn("ordered", F.lit(1))


def subscribers_by_month(subscription_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Users with an active box subscription at each month start, as known then."""
    return active_box_states(subscription_log, as_of).where("user_id is not null").select(
        "user_id", F.col("month").alias("snapshot")).distinct().withColumn("subscriber", F.lit(1.0))


def _with_subscriber(features: DataFrame, subscribers: DataFrame) -> DataFrame:
    return features.join(subscribers, ["user_id", "snapshot"], "left").withColumn(
        "subscriber", F.coalesce(F.col("subscriber"), F.lit(0.0)))


def churn_risk_scores_of(allocation: DataFrame, subscribers: DataFrame, as_of: dt.date,
                         settings: Settings = DEFAULTS) -> DataFrame:
    window = settings.churn_days
    orders = user_orders(allocation)
    last_labelled = as_of - dt.timedelta(days=window)
    last_labelled = dt.date(last_labelled.year, last_labelled.month, 1)
    feats = snapshot_features(orders, last_labelled)
    labels = snapshot_labels(orders, window)
    examples = feats.join(labels, ["user_id", "snapshot"], "left").withColumn(
        "label", F.when(F.col("ordered").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    examples = _with_subscriber(examples, subscribers)
    months = [last_labelled]
    for _ in range(HOLDOUT_SNAPSHOTS - 1):
        prev = months[-1] - dt.timedelta(days=1)
        months.append(dt.date(prev.year, prev.month, 1))
    cut = lit_date(months[-1])
    # Label windows of training examples end before the first test snapshot.
    train = examples.where(F.col("snapshot") <= F.date_sub(cut, window))
    test = examples.where(F.col("snapshot") >= cut)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    # Score every customer on the orders before as_of.
    current = snapshot_features(orders.where(F.col("day") < lit_date(as_of)), as_of) \
        .where(F.col("snapshot") == lit_date(as_of))
    scored = model.transform(_with_subscriber(current, subscribers))
    scored = scored.withColumn("churn_probability", vector_to_array("probability")[1])
    prob = F.col("churn_probability")
    band = F.when(prob >= 0.7, F.lit("high")).when(prob >= 0.4, F.lit("medium")).otherwise(F.lit("low"))
    return scored.select("user_id", "recency", "orders", "log_revenue", "tenure", "box_share", "subscriber",
                         "churn_probability", band.alias("risk_band"), F.lit(auc).alias("holdout_auc"))


def churn_risk_scores(spark: SparkSession, root: str, as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Each customer's probability of passing 90 days without an order, from a model trained on past monthly
    snapshots."""
    src = Sources(spark, root)
    allocation = dated_allocation(allocate(newest_items(src.sale_docs)))
    return churn_risk_scores_of(allocation, subscribers_by_month(src.subscription_log, as_of), as_of)
