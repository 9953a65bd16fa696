from collections import defaultdict, deque

import pytest

from tideline.plans import reference_sql
from tideline.plans.customers import accounts, subscriptions
from tests.compare import assert_same_rows

JOBS = {
    "user_directory": accounts.user_directory,
    "display_names": accounts.display_names,
    "subscription_versions": subscriptions.subscription_versions,
    "current_subscriptions": subscriptions.current_subscriptions,
    "subscriber_status": subscriptions.subscriber_status,
    "latest_subscription_flags": subscriptions.latest_subscription_flags,
    "cancellations": subscriptions.cancellations,
    "primary_subscription": subscriptions.primary_subscription,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, root, duck, name):
    assert_same_rows(JOBS[name](spark, root), duck.sql(reference_sql("customers", name)))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    assert_same_rows(JOBS[name](spark, odd_root), odd_duck.sql(reference_sql("customers", name)))


def test_capitalization_examples(spark):
    rows = [("u1", "jean-LUC", "l'estran"), ("u2", "  anne ", None), ("u3", "élodie", "ÉCHARD")]
    df = spark.createDataFrame(rows, "_id string, firstname string, lastname string")
    got = {r.user_id: r for r in accounts.display_names_of(df).collect()}
    assert got["u1"].full_name == "Jean-Luc L'Estran"
    assert got["u1"].name_upper == "L'ESTRAN Jean-Luc"
    assert got["u1"].short_name == "Jean-Luc L"
    assert got["u2"].full_name is None
    assert got["u3"].short_name == "Élodie É"


def brute_force_tree(users, edges):
    out = {}
    graph = defaultdict(set)
    for s, d in edges:
        graph[s].add(d)
    for u in users:
        dist = {}
        queue = deque([(v, 1) for v in graph[u]])
        while queue:
            v, d = queue.popleft()
            if v in dist:
                continue
            dist[v] = d
            queue.extend((w, d + 1) for w in graph[v])
        dist.pop(u, None)
        direct = len(graph[u] - {u})
        out[u] = (direct, len(dist), max(dist.values(), default=0))
    return out


def test_referral_tree_matches_breadth_first_search(spark, root):
    users = spark.read.parquet(f"{root}/app_accounts.parquet")
    got = {r.user_id: (r.direct, r.descendants, r.depth)
           for r in accounts.referral_tree_size_of(spark, users).collect()}
    ids = {r._id for r in users.select("_id").collect()}
    edges = {(r._id, g.value) for r in users.select("_id", "godsons").collect() for g in (r.godsons or [])
             if g is not None and g.value in ids}
    assert got == brute_force_tree(ids, edges)


def test_referral_tree_with_cycle_and_chain(spark):
    # Made-up accounts: a -> b -> c -> a is a cycle, c -> d extends it, e is alone.
    rows = [("a", ["b"]), ("b", ["c"]), ("c", ["a", "d", "zz"]), ("d", None), ("e", []), ("a", ["b"])]
    df = spark.createDataFrame(
        [(i, [{"value": g} for g in gs] if gs is not None else None) for i, gs in rows],
        "_id string, godsons array<struct<value:string>>")
    got = {r.user_id: (r.direct, r.descendants, r.depth) for r in accounts.referral_tree_size_of(spark, df).collect()}
    assert got == {"a": (1, 3, 3), "b": (1, 3, 2), "c": (2, 3, 2), "d": (0, 0, 0), "e": (0, 0, 0)}


def test_active_subscriptions_match_reference_sql(spark, root, duck):
    assert_same_rows(subscriptions.active_subscriptions_monthly(spark, root),
                     duck.sql(reference_sql("customers", "active_subscriptions_monthly")))


def test_active_subscriptions_on_odd_rows(spark, odd_root, odd_duck):
    assert_same_rows(subscriptions.active_subscriptions_monthly(spark, odd_root),
                     odd_duck.sql(reference_sql("customers", "active_subscriptions_monthly")))


def test_place_subscriber_flow_matches_reference_sql(spark, root, duck):
    assert_same_rows(subscriptions.place_subscriber_flow(spark, root),
                     duck.sql(reference_sql("customers", "place_subscriber_flow")))


def test_place_subscriber_flow_on_odd_rows(spark, odd_root, odd_duck):
    assert_same_rows(subscriptions.place_subscriber_flow(spark, odd_root),
                     odd_duck.sql(reference_sql("customers", "place_subscriber_flow")))
