import datetime as dt

from pyspark.sql import functions as F

from tideline.plans.retention import churn


def test_scores_are_probabilities_and_beat_chance(spark, root):
    scores = churn.churn_risk_scores(spark, root)
    stats = scores.agg(F.min("churn_probability"), F.max("churn_probability"), F.first("holdout_auc")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] > 0.6
    assert scores.select("user_id").distinct().count() == scores.count()


def test_labels_follow_the_window(spark):
    # A made-up user orders on 2023-01-10 and 2023-05-20.
    orders = spark.createDataFrame([("u", "o1", dt.date(2023, 1, 10), 100, 1), ("u", "o2", dt.date(2023, 5, 20), 100, 0)],
                                   "user_id string, order_id string, day date, cents long, box int")
    got = {r.snapshot for r in churn.snapshot_labels(orders, 90).collect()}
    # 2023-05-20 is within 90 days after 2023-03-01, 2023-04-01 and 2023-05-01, not 2023-02-01.
    assert dt.date(2023, 3, 1) in got and dt.date(2023, 5, 1) in got
    assert dt.date(2023, 2, 1) not in got and dt.date(2023, 6, 1) not in got
    feats = {r.snapshot: r for r in churn.snapshot_features(orders, dt.date(2023, 7, 1)).collect()}
    assert feats[dt.date(2023, 2, 1)].orders == 1 and feats[dt.date(2023, 6, 1)].orders == 2
    assert dt.date(2023, 1, 1) not in feats
