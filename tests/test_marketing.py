import datetime as dt

import pytest
from pyspark.sql import functions as F
from tideline.plans.marketing import ads
from tideline.sources.schemas import schema


def test_campaign_sums_means_and_accounts(spark):
    # A made-up campaign on two accounts.
    day = dt.datetime(2024, 5, 1)
    row = {"report": "campaign", "date": day, "campaign_id": 1, "campaign_name": "Spring", "ad_network_type": "SEARCH",
           "campaign_budget_amount_micros": 5_000_000, "clicks": 3, "invalid_clicks": 1, "cost_micros": 1_500_000,
           "customer_id": 7, "average_cpc": 0.5}
    rows = [row, row, {**row, "customer_id": 8, "average_cpc": None, "clicks": None}, {**row, "report": "media"}]
    found = ads.campaign_performance_of(spark.createDataFrame(rows, schema("ad_reports"))).collect()
    assert [(r.day, r.budget, r.clicks, r.invalid_clicks, r.cost, r.accounts, r.mean_average_cpc) for r in found] == [
        (day.date(), 5.0, 6, 3, 4.5, 2, 0.5)]


def test_campaign_totals_equal_the_report(spark, root):
    report = spark.read.parquet(f"{root}/ad_reports.parquet").where("report = 'campaign'")
    found = ads.campaign_performance(spark, root)
    totals = [F.sum(name) for name in ads.SUMS]
    assert tuple(found.agg(*totals).first()) == pytest.approx(tuple(report.agg(*totals).first()))


def test_media_rows_take_their_own_platforms_measures(spark):
    # Made-up media rows.
    day = {"report": "media", "date": dt.datetime(2024, 5, 1), "spend__facebook_ads": 1.0, "spend__adwords": 2.0,
           "link_clicks__facebook_ads": 5}
    rows = [{**day, "data_source_type": kind} for kind in ("facebookads", "adwords", "adwords", "other", None)]
    found = ads.unified_media_of(spark.createDataFrame(rows, schema("ad_reports"))).collect()
    assert {(r.platform, r.spend, r.link_clicks) for r in found} == {("facebookads", 1.0, 5), ("adwords", 2.0, None)}
    assert len(found) == 2


def test_media_of_all_rows(spark, root):
    found = ads.unified_media(spark, root)
    assert {r.platform for r in found.select("platform").distinct().collect()} == {"facebookads", "adwords"}
    assert found.where("platform = 'adwords' and website_purchases is not null").isEmpty()
