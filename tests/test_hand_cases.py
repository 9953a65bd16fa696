"""Hand-computed cases on hand-built rows (all names, ids and amounts are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from tideline.plans.customers.accounts import user_directory_of
from tideline.plans.customers.subscriptions import current_subscriptions_of, primary_subscription_of
from tideline.plans.finance.charges import split_components
from tideline.plans.orders.allocation import allocate
from tideline.plans.orders.items import newest_items, project_order_items
from tideline.plans.retention.cohorts import monthly_retention_ltv_of
from tideline.plans.finance.charges import cohort_retention
from tideline.sources.schemas import schema

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def line(name, channel, price, count=1, pos_items=1):
    return {"value": {"_id": f"off-{name}", "name": name, "channel": channel, "count": count, "refundedcount": 0,
                      "price": {"ttc": price, "ht": None, "tax": None, "currency": "eur"}, "refundeditems": None,
                      "items": [{"value": {"product": {"_id": f"p-{name}-{i}", "name": name, "type": None}}}
                                for i in range(pos_items)]}}


def doc(order_id, channel, updated, lines, total=None, sub_price=None, status="paid", shipped=None, user="u1"):
    return {"_id": order_id, "channel": channel, "createdat": ts(2023, 1, 1), "updatedat": updated,
            "user": {"_id": user}, "delivery": {"shippingat": shipped or ts(2023, 1, 1, 9),
                                                 "place": {"_id": "pl1", "description": "1 rue A, Ville 75001"}},
            "subscription": {"_id": "s1", "price": sub_price} if sub_price is not None else None,
            "payment": {"status": status, "price": {"ttc": total}}, "offerings": lines}


def docs(spark, rows):
    return spark.createDataFrame(rows, schema("sale_docs"))


def test_a_type_removed_later_comes_from_the_older_version(spark):
    v1 = doc("o1", "combo", ts(2023, 1, 1), [line("Casier", "combo", 2490), line("Huitres", "shop", 1000)], 3490, 2490)
    v2 = doc("o1", "combo", ts(2023, 1, 2), [line("Casier", "combo", 2490)], 2490, 2490)
    items = newest_items(docs(spark, [v1, v2, v2]))
    got = {(r.sale_type, r.updatedat.astimezone(UTC).day) for r in items.collect()}
    assert got == {("box", 2), ("addon", 1)}


def test_allocation_examples(spark):
    with_addon = doc("o1", "combo", ts(2023, 1, 1), [line("Casier", "combo", 2490), line("Plus", "shop", 1000)],
                     3490, 2490)
    box_alone = doc("o2", "combo", ts(2023, 1, 1), [line("Casier", "combo", 2490)], 1990, 2490)
    two_shop_lines = doc("o3", "shop", ts(2023, 1, 1), [line("Bulots", "shop", 500, 2), line("Bulots", "shop", 500, 2)],
                         2000)
    got = {(r.order_id, r.sale_type): r.amount_cents
           for r in allocate(newest_items(docs(spark, [with_addon, box_alone, two_shop_lines]))).collect()}
    assert got == {("o1", "box"): 2490, ("o1", "addon"): 1000, ("o2", "box"): 1990, ("o3", "shop"): 2000}


def test_an_order_of_unknown_amounts_has_total_zero(spark):
    rows = [doc("o1", "shop", ts(2023, 1, 1), [line("Bulots", "shop", None)]),
            doc("o2", "combo", ts(2023, 1, 1), [line("Casier", "combo", 5), line("Plus", "shop", 5)], None, 2490)]
    got = {(r.order_id, r.sale_type): (r.amount_cents, r.order_total) for r in allocate(newest_items(docs(spark, rows))).collect()}
    assert got == {("o1", "shop"): (None, 0), ("o2", "box"): (2490, 2490), ("o2", "addon"): (None, 2490)}


def test_box_choices_of_two_kept_versions(spark):
    from tideline.plans.orders.reports import box_choice_counts_of

    def chosen(order, updated, status, lines, shipped=ts(2023, 1, 5)):
        made = doc(order, "combo", updated, lines, 100, 50, shipped=shipped)
        return {**made, "subscription": {**made["subscription"], "ref": {"nth": 1, "status": status}}}

    box, plus = line("Casier", "combo", 5), line("Plus", "shop", 5)
    rows = [chosen("o1", ts(2023, 1, 1), "chosen/pre", [box, plus]), chosen("o1", ts(2023, 1, 2), "forced/auto", [box]),
            chosen("o2", ts(2023, 1, 1), None, [box]), chosen("o3", ts(2023, 1, 1), "forced/self", [box], ts(2023, 1, 6))]
    got = {(r.shippingat.day, r.total, r.chosen, r.other) for r in box_choice_counts_of(newest_items(docs(spark, rows))).collect()}
    assert got == {(5, 2, 1, 1), (6, 1, 1, 0)}


def test_each_kept_line_at_one_position_has_its_row(spark):
    from tideline.plans.orders.reports import sales_by_product_place_of

    rows = [doc("o1", "combo", ts(2023, 1, 1), [line("Plus", "shop", 500)], 500, 0),
            doc("o1", "combo", ts(2023, 1, 2), [line("Casier", "combo", 2490)], 2490, 2490)]
    got = {(r.line_pos, r.sale_type, r.unit_price) for r in sales_by_product_place_of(newest_items(docs(spark, rows * 2))).collect()}
    assert got == {(1, "addon", 500), (1, "box", 2490)}


def test_only_boxed_products_of_a_true_allergy_conflict(spark):
    from tideline.plans.orders.allergies import allergy_conflicts_of

    def holding(name, channel, kind):
        made = line(name, channel, 5)
        made["value"]["items"][0]["value"]["product"]["type"] = kind
        return made

    lines = [holding("Huitres", "combo", " Oyster "), holding("Crabe", "combo", "crustacean"), holding("Bar", "combo", "fish"),
             holding("Plus", "shop", "oyster")]
    orders = [doc("o1", "combo", ts(2023, 1, 1), lines * 2, 5, 5), doc("o2", "combo", ts(2023, 1, 1), lines, 5, 5, "refunded"),
              doc("o3", "combo", ts(2023, 1, 1), lines, 5, 5), doc("o3", "combo", ts(2023, 1, 2), lines[1:], 5, 5)]
    log = [{"_id": "s1", "_sdc_sequence": 1, "allergies": {"oysters": False, "fishes": True}},
           {"_id": "s1", "_sdc_sequence": 2, "allergies": {"oysters": True, "crustaceans": None, "fishes": False}}]
    found = allergy_conflicts_of(docs(spark, orders), spark.createDataFrame(log, schema("subscription_log"))).collect()
    assert [(r.order_id, r.allergy, r.product_id) for r in found] == [("o1", "oysters", "p-Huitres-0")]


def test_sunday_shipping_gives_monday_sale_and_its_week(spark):
    sunday = doc("o1", "shop", ts(2023, 1, 1), [line("Bulots", "shop", 500)], 500, shipped=ts(2023, 1, 1, 10))
    row = project_order_items(newest_items(docs(spark, [sunday]))).first()
    assert row.shipping_date == dt.date(2023, 1, 1) and row.week_start == dt.date(2022, 12, 26)


def test_split_charge_components_and_refund_once(spark):
    classified = spark.createDataFrame(
        [("c1", ts(2023, 3, 1), dt.date(2023, 3, 1), "cus", "a@example.com", "box_addon", 3490, 500, 2490, 1000,
          0, "s1", "pl1", "1 rue A, Ville 75001")],
        "charge_id string, created timestamp, charge_date date, customer string, receipt_email string, "
        "charge_type string, amount_cents long, refunded_cents long, subscription_price long, addon_cents long, "
        "shop_cents long, subscription_id string, place_id string, place_description string")
    areas = spark.createDataFrame([("75001", "Paris", "Paris", "Capitale", "Paris")],
                                  "code_postal string, nom_commune string, nom_departement string, nom_region string, "
                                  "zone string")
    got = {r.component: r for r in split_components(classified, areas).collect()}
    assert got["box"].amount_cents == 2490 and got["addon"].amount_cents == 1000
    assert got["box"].refunded_cents + got["addon"].refunded_cents == 500
    assert got["box"].region == "Capitale" and got["box"].city == "Ville 75001"


def _subs(spark, rows):
    out = []
    for sid, seq, start, formula, ship in rows:
        out.append({"_id": sid, "formula": formula, "startingat": start, "_sdc_sequence": seq,
                    "updatedat": ts(2023, 1, 1), "_sdc_received_at": ts(2023, 1, 1), "user": {"_id": "u1"},
                    "upcoming": {"shippingat": ship, "deliveryat": ship}})
    return spark.createDataFrame(out, schema("subscription_log"))


def test_primary_subscription_prefers_the_active_one(spark):
    subs = _subs(spark, [("a", 5, ts(2022, 5, 1), "subscription", None), ("b", 9, None, "subscription", None)])
    row = primary_subscription_of(subs, dt.date(2023, 1, 1)).first()
    assert row.primary_id == "a" and row.primary_active and row.active_count == 1


def test_next_shipping_is_a_paris_date(spark):
    subs = _subs(spark, [("a", 1, ts(2022, 5, 1), "subscription", ts(2023, 7, 1, 22, 30))])
    assert current_subscriptions_of(subs).first().next_shipping_date == dt.date(2023, 7, 2)


def test_phone_normalization(spark):
    rows = [{"_id": "u1", "phone": "06 00 00 00 01", "createdat": ts(2023, 1, 1)},
            {"_id": "u2", "phone": "", "createdat": ts(2023, 1, 1)},
            {"_id": "u3", "phone": "01 23 45 67 89", "createdat": ts(2023, 1, 1)},
            {"_id": "u4", "phone": "+44 20 7946 0000", "createdat": ts(2023, 1, 1)}]
    got = {r.user_id: (r.phone_landline, r.phone_mobile)
           for r in user_directory_of(spark.createDataFrame(rows, schema("app_accounts"))).collect()}
    assert got == {"u1": (None, "+33600000001"), "u2": (None, None), "u3": ("+33123456789", None),
                   "u4": (None, "+442079460000")}


def test_cohort_example(spark):
    df = spark.createDataFrame([("A", dt.date(2023, 1, 31)), ("A", dt.date(2023, 2, 1)), ("B", dt.date(2023, 1, 10))],
                               "user_id string, sale_date date")
    got = {(r.cohort, r.month_index): (r.customers, r.ratio) for r in cohort_retention(df, "user_id", "sale_date")
           .collect()}
    assert got == {("202301", 0): (2, 1.0), ("202301", 1): (1, 0.5)}


def test_retention_example(spark):
    rows = [(f"o{i}", f"c{i}", dt.date(2023, 1, 5), 1000) for i in range(4)]
    rows += [("p1", "c0", dt.date(2023, 2, 5), 3000), ("p2", "c1", dt.date(2023, 2, 6), 3000)]
    df = spark.createDataFrame(rows, "order_id string, customer string, sale_date date, amount_cents long")
    feb = monthly_retention_ltv_of(df).where(F.col("month") == dt.date(2023, 2, 1)).first()
    assert feb.retention == 0.5 and feb.lifetime == 2.0 and feb.rpc == 30.0 and feb.value == 60.0


def test_churn_starts_after_ninety_days(spark):
    from tideline.plans.finance.charges import payment_customer_kpis_of
    as_of = dt.date(2023, 6, 1)
    comps = spark.createDataFrame(
        [("c1", "box", as_of - dt.timedelta(days=90), "k90", "k90@example.com", 1000, 0, "s1", "pl1"),
         ("c2", "box", as_of - dt.timedelta(days=91), "k91", "k91@example.com", 1000, 0, "s2", "pl1")],
        "charge_id string, component string, charge_date date, customer string, receipt_email string, "
        "amount_cents long, refunded_cents long, subscription_id string, place_id string")
    accounts = spark.createDataFrame([{"_id": "u1", "email": "k90@example.com", "createdat": ts(2022, 1, 1)}],
                                     schema("app_accounts"))
    got = {r.customer: (r.recency, r.churned, r.user_id)
           for r in payment_customer_kpis_of(comps, accounts, as_of).collect()}
    assert got == {"k90": (90, False, "u1"), "k91": (91, True, None)}


def test_membership_is_three_valued(spark):
    from tideline.operators.joins import flag_membership
    probes = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    values = spark.createDataFrame([(1,), (None,)], "v int")
    got = {r.x: r.member for r in flag_membership(probes, "x", values, "v", "member").collect()}
    assert got == {1: True, 2: None, None: None}
    without_null = spark.createDataFrame([(1,)], "v int")
    got = {r.x: r.member for r in flag_membership(probes, "x", without_null, "v", "member").collect()}
    assert got == {1: True, 2: False, None: None}


def test_purchase_rank_equals_sql_rank(spark, root):
    from pyspark.sql import Window
    from tideline.operators.history import purchase_rank
    alloc = allocate(newest_items(spark.read.parquet(f"{root}/sale_docs.parquet")))
    rows = alloc.select("order_id", "sale_type", "user_id", "shipping_date")
    got = purchase_rank(rows, "user_id", "shipping_date")
    want = rows.where(F.col("user_id").isNotNull() & F.col("shipping_date").isNotNull()).withColumn(
        "want", F.rank().over(Window.partitionBy("user_id").orderBy("shipping_date")))
    joined = got.join(want.select("order_id", "sale_type", "want"), ["order_id", "sale_type"], "left")
    assert joined.where(~F.col("purchase_rank").eqNullSafe(F.col("want"))).count() == 0


def test_array_element_access(spark):
    import pytest
    from tideline.functions.nested import element
    df = spark.createDataFrame([([1, 2],)], "a array<int>")
    assert df.select(element(F.col("a"), 1), element(F.col("a"), 5)).first() == (2, None)
    with pytest.raises(Exception):
        df.select(element(F.col("a"), 5, strict=True)).collect()


def test_companies_are_matched_by_email(spark):
    # Made-up companies.
    from tideline.plans.places.crm import crm_lead_status_of, partner_audit_of

    day = dt.datetime(2024, 1, 1)
    companies = spark.createDataFrame(
        [(1, "a@x.example", "OPEN", day), (2, "a@x.example", None, None), (3, "b@x.example", "OPEN", day),
         (4, "c@x.example", None, day), (5, None, "OPEN", day), (6, "", None, day), (7, "A@x.example", "CONNECTED", day)],
        "company_id long, email string, lead_status string, modified_at timestamp")
    places = spark.createDataFrame([("p1", "a@x.example"), ("p2", "a@x.example"), ("p3", None), ("p4", "")],
                                   "_id string, email string")
    got = {r.company_id: (r.known_place, r.new_lead_status) for r in crm_lead_status_of(companies, places).collect()}
    assert got == {1: (True, "OPEN"), 3: (False, "IN_PROGRESS"), 4: (False, "NEW"), 5: (False, "OPEN"), 6: (False, None),
                   7: (False, "CONNECTED")}
    audit = {(r.company_id, r.place_id, r.partner_status, r.lead_status)
             for r in partner_audit_of(companies, places).collect()}
    partner, former = ("partner", "OPEN"), ("former partner", "IN_PROGRESS")
    assert audit == {(1, "p1", *partner), (1, "p2", *partner), (2, "p1", *partner), (2, "p2", *partner),
                     (3, None, *former), (4, None, *former), (7, None, *former)}
