"""CRM companies matched with pickup points by e-mail.

The CRM export wraps each property as ``{value}``.  E-mails are compared as exact text;
NULL and empty ones match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.versions import pick_one
from tideline.sources.readers import Sources


def companies_of(crm_companies: DataFrame) -> DataFrame:
    """The export's companies with plain columns."""
    return crm_companies.select(
        F.col("id").alias("company_id"), F.col("property_email.value").alias("email"),
        F.col("property_lead_status.value").alias("lead_status"), F.col("lastmodifieddate.value").alias("modified_at"))


def _place_emails(pickup_points: DataFrame) -> DataFrame:
    return pickup_points.where("email is not null and email <> ''").select("email", F.col("_id").alias("place_id"))


def crm_lead_status_of(companies: DataFrame, pickup_points: DataFrame) -> DataFrame:
    """New lead status per company: 'OPEN' when its e-mail is a pickup point's;
    otherwise an 'OPEN' lead goes back to 'IN_PROGRESS' and one without status becomes
    'NEW'.  Of companies sharing an e-mail the last modified stays; companies without
    e-mail all stay as they are."""
    has_email = F.coalesce(F.col("email") != "", F.lit(False))
    columns = ["company_id", "email", "lead_status"]
    newest = pick_one(companies.where(has_email), ["email"], [("modified_at", "max"), ("company_id", "max")])
    rows = newest.select(*columns).union(companies.where(~has_email).select(*columns))
    known = _place_emails(pickup_points).select("email").distinct().withColumn("known_place", F.lit(True))
    joined = rows.join(known, "email", "left").withColumn("known_place", F.coalesce("known_place", F.lit(False)))
    status = F.col("lead_status")
    new_status = (F.when(F.col("known_place"), "OPEN").when(has_email & (status == "OPEN"), "IN_PROGRESS")
                  .when(has_email & status.isNull(), "NEW").otherwise(status))
    return joined.select(*columns, "known_place", new_status.alias("new_lead_status"))


def crm_lead_status(spark: SparkSession, root: str) -> DataFrame:
    """New CRM lead status per company from whether its e-mail belongs to a pickup point."""
    return crm_lead_status_of(companies_of(Sources(spark, root).crm_companies),
                              Sources(spark, root).pickup_points)


def partner_audit_of(companies: DataFrame, pickup_points: DataFrame) -> DataFrame:
    """Companies with an e-mail beside every pickup point that has it: 'partner' with a
    match, 'former partner' without."""
    rows = companies.where("email is not null and email <> ''").select("company_id", "email")
    joined = rows.join(_place_emails(pickup_points), "email", "left")
    match = F.col("place_id").isNotNull()
    return joined.select("company_id", "place_id", "email",
                         F.when(match, "partner").otherwise("former partner").alias("partner_status"),
                         F.when(match, "OPEN").otherwise("IN_PROGRESS").alias("lead_status"))


def partner_audit(spark: SparkSession, root: str) -> DataFrame:
    """CRM companies with an e-mail, labelled partner or former partner by pickup-point e-mail."""
    return partner_audit_of(companies_of(Sources(spark, root).crm_companies),
                            Sources(spark, root).pickup_points)
