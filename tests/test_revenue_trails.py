"""Payment trail, recurring revenue and customer value by channel; rows in the cases are made up."""

import datetime as dt

import pytest

from tideline.plans import reference_sql
from tideline.plans.customers import recurring_revenue
from tideline.plans.finance import payment_trail
from tideline.plans.marketing import customer_value
from tideline.sources.schemas import schema
from tests.compare import assert_same_rows

JOBS = {
    ("finance", "payment_trail"): payment_trail.payment_trail,
    ("customers", "recurring_revenue_movements"): recurring_revenue.recurring_revenue_movements,
    ("marketing", "channel_customer_value"): customer_value.channel_customer_value,
}


@pytest.mark.parametrize("key", sorted(JOBS), ids=lambda k: k[1])
def test_matches_reference_sql(spark, root, duck, key):
    assert_same_rows(JOBS[key](spark, root), duck.sql(reference_sql(*key)))


@pytest.mark.parametrize("key", sorted(JOBS), ids=lambda k: k[1])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, key):
    assert_same_rows(JOBS[key](spark, odd_root), odd_duck.sql(reference_sql(*key)))


def table(spark, name, rows):
    """Rows of a source, given as dicts of the columns that matter."""
    def full(kind, value):
        if value is None or not hasattr(kind, "fields"):
            return value
        return tuple(full(f.dataType, value.get(f.name)) for f in kind.fields)

    return spark.createDataFrame([full(schema(name), row) for row in rows], schema(name))


def day(month, number, hour=0):
    return dt.datetime(2024, month, number, hour)


def test_every_finding_of_the_payment_trail(spark):
    def order(name, charge, cents, refund=None, status="paid", at=2):
        return {"_id": name, "updatedat": day(1, at), "payment": {
            "status": status, "price": {"ttc": cents}, "refundedprice": {"ttc": refund}, "stripe": {"chargeid": charge}}}

    orders = [order("fine", "c1", 100), order("fine", "c1", 1, at=1), order("shared", "c1", 100), order("no charge", None, 5),
              order("lost", "c9", 5), order("unbooked", "c2", 7), order("short", "c3", 8), order("refunded", "c4", 9, 9),
              order("open", None, 5, status="failed"), order("free", "c5", None)]
    charged = [("c1", 100, "succeeded", 0), ("c2", 7, "succeeded", 0), ("c3", 9, "succeeded", None), ("c4", 9, "succeeded", 3),
               ("c5", 4, "succeeded", 0), ("c6", 4, "succeeded", 0), ("c9", 5, "failed", 0)]
    charges = [{"id": i, "amount": a, "status": s, "amount_refunded": r, "_sdc_extracted_at": day(1, 1)} for i, a, s, r in charged]
    booked = [("b1", "c1", 60, "charge"), ("b2", "c1", 40, "payment"), ("b2", "c1", 40, "payment"), ("b3", "c3", 8, "charge"),
              ("b4", "c4", 9, "charge"), ("b5", "c5", 4, "charge"), ("b6", "c7", 4, "charge"), ("b7", "c2", 7, "refund")]
    ledger = [{"id": i, "source": s, "amount": a, "type": t} for i, s, a, t in booked]
    found = payment_trail.payment_trail_of(
        table(spark, "sale_docs", orders), table(spark, "charges", charges), table(spark, "ledger_entries", ledger)).collect()
    assert {(r.order_id or r.charge_id): r.finding for r in found} == {
        "fine": "agrees", "shared": "agrees", "no charge": "missing_charge", "lost": "missing_charge",
        "unbooked": "missing_in_ledger", "short": "amount_differs", "refunded": "refund_differs", "free": "amount_differs",
        "c6": "missing_order", "c7": "missing_charge"}
    assert len(found) == 10


def test_every_movement_of_recurring_revenue(spark):
    def version(name, month, price, rate="monthly", active=True, number=1):
        return {"_id": name, "updatedat": day(month, number), "_sdc_sequence": month, "price": price, "rate": rate,
                "startingat": day(1, 1) if active else None, "formula": "subscription"}

    log = [version("a", 1, 3000), version("a", 2, None, active=False), version("a", 4, None, rate=None),
           version("b", 1, 1200, "weekly"), version("b", 4, 600, "weekly"), version("c", 1, 100), version("c", 4, 500),
           version("c", 4, 200, number=2), version("d", 4, -5)]
    worth = recurring_revenue.monthly_worth_of(table(spark, "subscription_log", log), table(spark, "app_documents", []))
    found = {r.month.month: tuple(r)[1:] for r in recurring_revenue.recurring_revenue_movements_of(worth).collect()}
    assert found == {1: (0, 83, 0, 0, 0, 0, 83, 3), 2: (83, 0, 0, 0, 0, 30, 53, 2), 3: (53, 0, 0, 0, 0, 0, 53, 2),
                     4: (53, 0, 30, 1, 26, 0, 58, 3)}
    assert recurring_revenue.recurring_revenue_movements_of(worth.limit(0)).count() == 0


def test_customers_belong_to_their_first_channel(spark):
    def event(visitor, user, at, source, medium="cpc"):
        return {"user_pseudo_id": visitor, "user_id": user, "event_timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 10**6,
                "traffic_source": {"source": source, "medium": medium}}

    def order(name, user, at, cents=1000, status="paid"):
        return {"_id": name, "createdat": at, "updatedat": at, "user": {"_id": user},
                "payment": {"status": status, "price": {"ttc": cents}}}

    events = [event("v1", None, day(1, 1), "search"), event("v1", "u1", day(1, 5), "mail"), event("v2", "u1", day(1, 3), "mail"),
              event("v3", "u2", day(2, 2), "mail"), event("v4", "u3", day(1, 9), None), event("v4", "u3", day(1, 9), "search")]
    orders = [order("1", "u1", day(1, 10)), order("2", "u1", day(4, 9)), order("3", "u1", day(4, 8, 23)),
              order("4", "u2", day(2, 1)), order("5", "u3", day(1, 9), None, None), order("6", "u4", day(1, 9), status="failed")]
    found = customer_value.channel_customer_value_of(table(spark, "web_events", events), table(spark, "sale_docs", orders))
    # 90 days after 10 January 2024 is 9 April at midnight, which no longer counts.
    assert {tuple(r) for r in found.collect()} == {
        ("search", "cpc", dt.date(2024, 1, 1), 2, 4, 20.0, 30.0), (None, None, dt.date(2024, 2, 1), 1, 1, 10.0, 10.0)}
