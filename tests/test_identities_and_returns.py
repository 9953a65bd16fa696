"""Identities, advertising returns, pauses, billing checks and affinities against SQL and plain Python.

Every name, id and amount in hand-built rows is made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tideline.operators.asof import last_known
from tideline.operators.components import connected_components
from tideline.plans import reference_sql
from tideline.plans.customers import billing_check, identities, pauses
from tideline.plans.marketing import returns
from tideline.plans.orders import affinity
from tideline.sources.schemas import schema

UTC = dt.timezone.utc
JOBS = {"campaign_return": ("marketing", returns.campaign_return),
        "subscription_pauses": ("customers", pauses.subscription_pauses),
        "subscription_reconciliation": ("customers", billing_check.subscription_reconciliation),
        "product_affinity": ("orders", affinity.product_affinity)}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, root, duck, name):
    package, job = JOBS[name]
    found = job(spark, root)
    assert not found.isEmpty()
    assert_same_rows(found, duck.sql(reference_sql(package, name)))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    package, job = JOBS[name]
    assert_same_rows(job(spark, odd_root), odd_duck.sql(reference_sql(package, name)))


def people(rows):
    """Union-find over rows of identifiers: each identifier with its person's smallest."""
    parent = {}

    def top(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for row in rows:
        held = [x for x in row if x]
        for x in held:
            a, b = sorted((top(held[0]), top(x)))
            parent[b] = a
    return {node: top(node) for node in parent}


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_identities_equal_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{path}/{name}.parquet").select(*columns).collect()]
    none = F.lit(None)
    raw = (read("app_accounts", "_id", "customer", "email") + read("subscription_log", "user._id", none, "user.email")
           + read("sale_docs", "user._id", "payment.stripe.customerid", "user.email")
           + read("charges", none, "customer", "receipt_email")
           + [(None, i, mail) for i, kind, mail in read("provider_objects", "id", "object", "email") if kind == "customer"])
    clean = [[f"{kind}:{value}" if value and value.strip(" ") else None
              for kind, value in (("user", u), ("customer", c), ("email", (e or "").strip(" ").lower()))] for u, c, e in raw]
    wanted = people(clean)
    sizes = {}
    for person in wanted.values():
        sizes[person] = sizes.get(person, 0) + 1
    found = {f"{r.kind}:{r.value}": (r.person_id, r.identifiers) for r in identities.customer_identities(spark, path).collect()}
    assert found == {node: (person, sizes[person]) for node, person in wanted.items()}


def test_long_chain_and_shared_email(spark):
    chain = [(f"user:{i:04d}", f"customer:{i + i % 2:04d}", f"email:{i - i % 2}@x.example") for i in range(600)]
    shared = [(f"user:s{i}", None, "email:office@x.example") for i in range(800)]
    rows = chain + shared + [(None, None, None), (None, "customer:alone", None)]
    random.Random(1).shuffle(rows)
    found = identities.customer_identities_of(spark.createDataFrame(rows, "user string, customer string, email string"))
    assert {f"{r.kind}:{r.value}": r.person_id for r in found.collect()} == people(rows)


def test_components_of_random_graphs(spark):
    chance = random.Random(5)
    for nodes, links in ((30, 20), (200, 150), (200, 400)):
        edges = [(chance.randrange(nodes), chance.randrange(nodes)) for _ in range(links)]
        found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
        wanted = people([(a + 1, b + 1) for a, b in edges])
        assert found == {a - 1: b - 1 for a, b in wanted.items() if a - 1 in found}
        assert all(b == a or a - 1 in found for a, b in wanted.items())


@pytest.mark.parametrize("current", [False, True])
def test_last_known_equals_a_plain_search(spark, current):
    chance = random.Random(2)
    rows = [(chance.choice("ab"), at, chance.choice([None, at])) for at in chance.sample(range(400), 150)]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    found = last_known(df, ["k"], ["at"], F.floor(F.col("at") / 50), F.col("v"), "seen", current)
    for r in found.collect():
        before = [v for k, at, v in rows if k == r.k and v is not None and (at < r.at or current and at == r.at)]
        assert r.seen == max(before, default=None)


def event(visitor, at, campaign=None, transaction=None, revenue=None):
    params = [{"key": "campaign", "value": {"string_value": campaign}}] if campaign is not None else None
    return {"user_pseudo_id": visitor, "event_timestamp": at, "event_name": "purchase" if transaction else "page_view",
            "event_params": params, "ecommerce": {"transaction_id": transaction, "purchase_revenue": revenue}}


def test_purchases_are_credited_within_thirty_days(spark):
    day, now = 86_400_000_000, 1_700_000_000_000_000
    rows = [
        event("edge", now - 30 * day, " Spring "), event("edge", now, None, "t1", 10.0),
        event("late", now - 30 * day - 1, "spring"), event("late", now, None, "t2", 20.0),
        event("tie", now - day, "beta"), event("tie", now - day, "Alpha"), event("tie", now, " ", "t3", 30.0),
        event("own", now - day, "beta"), event("own", now, "gamma", "t4", None),
        event("after", now + 1, "beta"), event("after", now, None, "t5", 5.0),
        # One transaction sent three times counts at its first event only.
        event("again", now - day, "beta"), event("again", now + 9, None, "t6", 99.0), event("again", now, None, "t6", 6.0),
        event("again", now, None, "t6", 7.0), event("zz", now, None, "t6", 1000.0),
    ]
    found = returns.credited_purchases_of(spark.createDataFrame(rows, schema("web_events")))
    assert {(r.visitor, r.campaign, r.revenue) for r in found.collect()} == {
        ("edge", "spring", 10.0), ("late", None, 20.0), ("tie", "alpha", 30.0), ("own", "gamma", None), ("after", None, 5.0),
        ("again", "beta", 7.0)}


def test_pause_over_a_month_end(spark):
    def at(*when):
        return dt.datetime(*when, tzinfo=UTC)

    def log(name, *versions):
        return [(name, when, i, active) for i, (when, active) in enumerate(versions)]

    rows = log("a", (at(2023, 1, 1), True), (at(2023, 1, 30, 9), False), (at(2023, 1, 31), False), (at(2023, 2, 2, 8), True))
    rows += log("same day", (at(2023, 3, 1), False), (at(2023, 3, 2), True), (at(2023, 3, 5, 8), False), (at(2023, 3, 5, 9), True))
    rows += log("cancelled", (at(2023, 1, 1), True), (at(2023, 2, 1), False))
    rows += log("equal times", (at(2023, 1, 1), True), (at(2023, 2, 1), False), (at(2023, 2, 1), True))
    versions = spark.createDataFrame(rows, "subscription_id string, updatedat timestamp, _sdc_sequence long, active boolean")
    found = {(r.subscription_id, r.month.isoformat(), r.days_paused) for r in pauses.subscription_pauses_of(versions).collect()}
    assert found == {("a", "2023-01-01", 2), ("a", "2023-02-01", 1), ("same day", "2023-03-01", 0)}


def test_each_billing_finding(spark):
    start = dt.datetime(2023, 1, 1, tzinfo=UTC)

    def ours(name, active=True, price=100, quantity=1, rate="weekly", stripe=""):
        return {"_id": name, "stripe_id": f"p-{name}" if stripe == "" else stripe, "_sdc_sequence": 2, "rate": rate, "price": price,
                "quantity": quantity, "startingat": start if active else None}

    def theirs(name, status="active", price=100, quantity=1, interval="week", count=1):
        return {"id": f"p-{name}", "object": "subscription", "status": status, "quantity": quantity,
                "plan": {"interval": interval, "interval_count": count, "amount": price}}

    pairs = {"agrees": (ours("agrees"), theirs("agrees", status=None)),
             "status_differs": (ours("status_differs"), theirs("status_differs", "canceled", price=5)),
             "price_differs": (ours("price_differs", price=None), theirs("price_differs", quantity=9)),
             "quantity_differs": (ours("quantity_differs", quantity=2), theirs("quantity_differs", count=2)),
             "cadence_differs": (ours("cadence_differs", rate="biweekly"), theirs("cadence_differs")),
             "missing_at_provider": (ours("missing_at_provider", stripe=None), None),
             "missing_in_app": (None, theirs("missing_in_app"))}
    log = [a for a, _ in pairs.values() if a] + [{**pairs["agrees"][0], "_sdc_sequence": 1, "price": 7}]
    found = billing_check.subscription_reconciliation_of(
        spark.createDataFrame(log, schema("subscription_log")),
        spark.createDataFrame([b for _, b in pairs.values() if b] * 2, schema("provider_objects"))).collect()
    assert len(found) == len(pairs)
    assert all(r.finding == (r.subscription_id or r.stripe_id.removeprefix("p-")) for r in found)


def test_affinity_counts_each_order_once(spark):
    baskets = {"o1": "ab", "o2": "abc", "o3": "a", "o4": "cc", "o5": "bb"}
    items = [(order, product) for order, held in baskets.items() for product in held] + [("o6", None)]
    found = affinity.product_affinity_of(spark.createDataFrame(items * 2, "order_id string, product_id string")).collect()
    assert {tuple(r)[:5] for r in found} == {("a", "b", 2, 3, 3), ("a", "c", 1, 3, 2), ("b", "c", 1, 3, 2)}
    assert {round(r.lift, 9) for r in found} == {round(2 * 5 / 9, 9), round(5 / 6, 9)}
