from pyspark.sql import functions as F

from tideline.plans.customers import profiles
from tideline.plans.orders.allocation import revenue_allocation
from tideline.plans.retention import facts
from tideline.sources.readers import Sources


def test_profile_has_one_row_per_user(spark, root):
    prof = profiles.customer_360(spark, root)
    users = spark.read.parquet(f"{root}/app_accounts.parquet").select("_id").distinct().count()
    assert prof.count() == users
    assert prof.select("user_id").distinct().count() == users


def test_profile_revenue_matches_allocation(spark, root):
    prof = profiles.customer_360(spark, root)
    alloc = revenue_allocation(spark, root).where(F.col("user_id").isNotNull())
    users = spark.read.parquet(f"{root}/app_accounts.parquet").select(F.col("_id").alias("user_id")).distinct()
    want = alloc.join(users, "user_id").agg(F.sum("amount_cents")).first()[0] / 100
    got = prof.agg(F.sum("revenue")).first()[0]
    assert abs(got - want) < 1e-6


def test_segments_and_helpdesk(spark, root):
    seg = profiles.customer_segments(spark, root)
    phases = {r.phase for r in seg.select("phase").distinct().collect()}
    assert phases <= set(profiles.SEGMENT_PHASES)
    stages = {r.crm_stage for r in seg.select("crm_stage").distinct().collect()}
    assert stages <= {"subscriber", "customer", "former_customer", "lead"}
    desk = profiles.helpdesk_profiles(spark, root)
    assert desk.where(F.col("orders").isNull() | F.col("has_subscription").isNull()).count() == 0


def test_french_labels(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2023-08-15",)], "d string").select(F.col("d").cast("date"))
    got = [r[0] for r in df.select(profiles.french_date(F.col("d"))).collect()]
    assert got == ["mardi 2 janvier 2024", "mardi 15 août 2023"]


def test_sales_fact_keeps_allocation_grain(spark, root):
    fact = facts.sales_fact_of(Sources(spark, root), profiles.DEFAULTS.as_of)
    alloc = revenue_allocation(spark, root)
    assert fact.count() == alloc.count()
    assert fact.select("order_id", "sale_type").distinct().count() == alloc.count()
    assert fact.where(F.col("phase").isNull()).count() == 0


def test_profile_refresh_stores_three_tables(spark, root, tmp_path):
    paths = profiles.refresh_customer_profiles(spark, Sources(spark, root), profiles.DEFAULTS.as_of, str(tmp_path))
    counts = {k: spark.read.parquet(p).count() for k, p in paths.items()}
    assert counts["profiles"] == counts["segments"] == counts["helpdesk"] > 0
