"""One person per customer across the app, orders, subscriptions and payments.

A customer has an app user id, ids at the payment provider and e-mail addresses.  Identifiers
that stand in one row of any source belong to one person, and so on through chains of rows:
a person is a connected component of identifiers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.components import connected_components
from tideline.sources.readers import Sources
from tideline.sources.sinks import materialized

KINDS = ("user", "customer", "email")


def _identifier(kind: str, value: Column) -> Column:
    """``kind:value``; NULL for a NULL or blank value.  E-mails ignore case and outer spaces."""
    value = F.lower(F.trim(value)) if kind == "email" else value
    return F.when(F.trim(value) != "", F.concat(F.lit(f"{kind}:"), value))


def _rows(source: DataFrame, **values: str) -> DataFrame:
    """The distinct combinations of identifiers in a source's rows."""
    return source.select(*[
        (_identifier(kind, F.col(values[kind])) if kind in values else F.lit(None).cast("string")).alias(kind)
        for kind in KINDS]).distinct()


def customer_identities_of(rows: DataFrame) -> DataFrame:
    """One row per distinct identifier in ``rows(user, customer, email)``.

    ``person_id`` is the person's smallest ``kind:value`` text and ``identifiers`` counts the
    person's distinct identifiers.  An identifier that stands alone is a person too."""
    found = rows.select(F.array_compact(F.array(*KINDS)).alias("ids")).where(F.size("ids") > 0)
    pairs = materialized(found.select(F.col("ids")[0].alias("first"), F.explode("ids").alias("id")).distinct(), "identifiers")
    people = connected_components(pairs.select("id", "first"))
    known = pairs.select(F.col("id").alias("identifier")).distinct()
    known = known.join(people, F.col("identifier") == F.col("node"), "left").select(
        "identifier", F.coalesce("component", "identifier").alias("person_id"))
    sizes = known.groupBy(F.col("person_id").alias("person")).agg(F.count("*").alias("identifiers"))
    return known.join(sizes, F.col("person_id") == F.col("person")).select(
        F.substring_index("identifier", ":", 1).alias("kind"),
        F.expr("substr(identifier, instr(identifier, ':') + 1)").alias("value"), "person_id", "identifiers")


def identifier_rows(src: Sources) -> DataFrame:
    """Identifiers that stand together in a row of any source: ``user``, ``customer`` and ``email``."""
    rows = [
        _rows(src.app_accounts, user="_id", customer="customer", email="email"),
        _rows(src.sale_docs, user="user._id", customer="payment.stripe.customerid", email="user.email"),
        _rows(src.subscription_log, user="user._id", email="user.email"),
        _rows(src.provider_objects.where("object = 'customer'"), customer="id", email="email"),
        _rows(src.charges, customer="customer", email="receipt_email"),
    ]
    return reduce(DataFrame.union, rows)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every known user id, payment customer id and e-mail with the person it belongs to."""
    return customer_identities_of(identifier_rows(Sources(spark, root)))
