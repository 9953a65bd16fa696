"""Declared schemas of the raw sources.

Sources are read with these schemas rather than inferred ones, so a loader that
changes a type is caught at read time.  Money is a struct of gross (``ttc``) and
net-of-VAT (``ht``) integer cents, the VAT percent and the currency.  App-database
arrays wrap each element as ``{value: element}``; web-event arrays do not.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "STRUCT<ttc: BIGINT, ht: BIGINT, tax: DOUBLE, currency: STRING>"
PRODUCT = "STRUCT<_id: STRING, name: STRING, type: STRING>"
META = "STRUCT<method: STRING, caliber: STRING, display: STRUCT<name: STRING, packaging: STRING, type: STRING>>"
IMAGE = "STRUCT<_id: STRING, url: STRING>"
SUPPLIER = ("STRUCT<_id: STRING, name: STRING, carrier: STRING, harbor: STRUCT<name: STRING>, "
            "boat: STRUCT<name: STRING>>")

SALE_ITEM = (f"STRUCT<product: {PRODUCT}, cost: STRUCT<ttc: BIGINT, ht: BIGINT, unit: STRING>, "
             f"portion: STRUCT<unit: STRING, quantity: DOUBLE>, piececount: BIGINT, description: STRING, "
             f"image: {IMAGE}, meta: {META}, supplier: {SUPPLIER}>")
REFUNDED_ITEM = (f"STRUCT<paymentrefundnth: BIGINT, reason: STRING, returnedcount: BIGINT, isreturned: BOOLEAN, "
                 f"price: {MONEY}>")
OFFERING_LINE = (f"STRUCT<_id: STRING, name: STRING, channel: STRING, count: BIGINT, refundedcount: BIGINT, "
                 f"price: {MONEY}, refundeditems: ARRAY<STRUCT<value: {REFUNDED_ITEM}>>, "
                 f"items: ARRAY<STRUCT<value: {SALE_ITEM}>>>")
PAYMENT = (f"STRUCT<status: STRING, margin: BIGINT, margin__fl: DOUBLE, price: {MONEY}, paidprice: {MONEY}, "
           f"refundedprice: {MONEY}, "
           f"stripe: STRUCT<customerid: STRING, subscriptionid: STRING, invoiceitemid: STRING, chargeid: STRING>, "
           f"coupon: STRUCT<_id: STRING, code: STRING, type: STRING, channel: STRING, discountpercentage: DOUBLE, "
           f"combodiscountedcount: BIGINT, discountprice: {MONEY}>, "
           f"refunds: ARRAY<STRUCT<value: STRUCT<nth: BIGINT, date: TIMESTAMP, price: {MONEY}>>>>")

# Columns that the media report has for each of its two platforms.
AD_METRICS = (("campaign", "STRING"), ("spend", "DOUBLE"), ("clicks_all", "BIGINT"), ("impressions", "BIGINT"),
              ("purchases", "BIGINT"), ("subscriptions", "BIGINT"), ("purchase_value", "DOUBLE"),
              ("subscription_value", "DOUBLE"), ("website_purchase_value", "DOUBLE"),
              ("website_subscription_value", "DOUBLE"))

DDL = {
    "sale_docs": (
        "_id STRING, channel STRING, createdat TIMESTAMP, updatedat TIMESTAMP, "
        "user STRUCT<_id: STRING, firstname: STRING, lastname: STRING, email: STRING, phone: STRING, "
        "anonymous: BOOLEAN>, "
        "delivery STRUCT<shippingat: TIMESTAMP, deliveryat: TIMESTAMP, place: STRUCT<_id: STRING, name: STRING, "
        "description: STRING, shipping: STRUCT<company: STRING, delay: BIGINT>>>, "
        "subscription STRUCT<_id: STRING, price: BIGINT, rate: STRING, quantity: BIGINT, "
        "ref: STRUCT<nth: BIGINT, status: STRING>>, "
        f"payment {PAYMENT}, "
        f"offerings ARRAY<STRUCT<value: {OFFERING_LINE}>>"
    ),
    "subscription_log": (
        "_id STRING, stripe_id STRING, formula STRING, rate STRING, price BIGINT, quantity BIGINT, "
        "startingat TIMESTAMP, createdat TIMESTAMP, updatedat TIMESTAMP, _sdc_sequence BIGINT, "
        "_sdc_received_at TIMESTAMP, user STRUCT<_id: STRING, email: STRING>, "
        "place STRUCT<_id: STRING, name: STRING, description: STRING>, "
        "allergies STRUCT<oysters: BOOLEAN, crustaceans: BOOLEAN, shells: BOOLEAN, fishes: BOOLEAN, "
        "others: STRING, invalid: BOOLEAN>, late STRUCT<lastingat: TIMESTAMP>, "
        "upcoming STRUCT<shippingat: TIMESTAMP, deliveryat: TIMESTAMP>, "
        "unsubscribed STRUCT<at: TIMESTAMP, reason: STRING, detailedreason: STRING>"
    ),
    "app_accounts": (
        "_id STRING, customer STRING, formula STRING, firstname STRING, lastname STRING, role STRING, "
        "email STRING, phone STRING, godfather STRING, godsons ARRAY<STRUCT<value: STRING>>, "
        "newsletter BOOLEAN, comments STRING, last4 STRING, createdat TIMESTAMP"
    ),
    "pickup_points": (
        "_id STRING, name STRING, description STRING, details STRING, email STRING, phone STRING, "
        "lat DOUBLE, lng DOUBLE, storage STRING, icebox STRING, comment STRING, createdat TIMESTAMP, "
        "updatedat TIMESTAMP, shipping STRUCT<delay: BIGINT, pickup: STRING, company: STRING>, "
        "openings ARRAY<STRUCT<value: STRUCT<day: STRING, schedule: STRING, hidden: BOOLEAN, "
        "tour: STRUCT<depositschedule: STRING>>>>, "
        "closing STRUCT<reason: STRING, from: TIMESTAMP, to: TIMESTAMP>"
    ),
    "offering_docs": (
        f"_id STRING, suppliername STRING, price {MONEY}, "
        f"items ARRAY<STRUCT<value: STRUCT<product: {PRODUCT}, "
        "allocations: ARRAY<STRUCT<value: STRUCT<stock: STRUCT<_id: STRING>, cost: STRUCT<unit: STRING>>>>>>>"
    ),
    "stock_lots": (
        "_id STRING, createdat TIMESTAMP, updatedat TIMESTAMP, "
        "buyer STRUCT<_id: STRING, firstname: STRING, lastname: STRING, email: STRING>, "
        f"cost {MONEY}, "
        f"item STRUCT<product: {PRODUCT}, meta: {META}, image: {IMAGE}, supplier: {SUPPLIER}, "
        "allocation: STRUCT<slicing: STRUCT<portion: STRUCT<unit: STRING, quantity: DOUBLE>, "
        "whole: STRUCT<quantity: DOUBLE>, inventory: STRUCT<initial: DOUBLE>>, "
        "available: STRUCT<bought: TIMESTAMP, arrival: TIMESTAMP, from: TIMESTAMP, to: TIMESTAMP>>>"
    ),
    "charges": (
        "id STRING, customer STRING, invoice STRING, receipt_email STRING, description STRING, status STRING, "
        "currency STRING, amount BIGINT, amount_captured BIGINT, amount_refunded BIGINT, paid BOOLEAN, "
        "captured BOOLEAN, refunded BOOLEAN, created TIMESTAMP, _sdc_extracted_at TIMESTAMP, "
        "source STRUCT<id: STRING, country: STRING>, "
        "shipping STRUCT<address: STRUCT<city: STRING, postal_code: STRING, country: STRING>>"
    ),
    "invoice_lines": (
        "id STRING, invoice STRING, customer STRING, date TIMESTAMP, type STRING, subscription STRING, "
        "description STRING, amount BIGINT, quantity BIGINT, livemode BOOLEAN, "
        "plan STRUCT<id: STRING, product: STRING, interval: STRING, interval_count: BIGINT, amount: BIGINT>, "
        "period STRUCT<start: TIMESTAMP, end: TIMESTAMP>, _sdc_extracted_at TIMESTAMP"
    ),
    "ledger_entries": (
        "id STRING, type STRING, description STRING, currency STRING, source STRING, amount BIGINT, "
        "net BIGINT, created TIMESTAMP, available_on BIGINT"
    ),
    "web_events": (
        "event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, user_id STRING, "
        "device STRUCT<category: STRING>, traffic_source STRUCT<name: STRING, source: STRING, medium: STRING>, "
        "event_params ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT>>>, "
        "ecommerce STRUCT<transaction_id: STRING, purchase_revenue: DOUBLE>, "
        "items ARRAY<STRUCT<item_id: STRING>>, feed STRING"
    ),
    "postcode_areas": (
        "code_postal STRING, nom_commune STRING, nom_departement STRING, nom_region STRING, zone STRING"
    ),
    "quality_scores": "product STRING, type STRING, score DOUBLE",
    "app_documents": (
        "_id STRING, collection STRING, _sdc_sequence BIGINT, createdat TIMESTAMP, updatedat TIMESTAMP, "
        "name STRING, type STRING, latinname STRING, faocode STRING, allergens ARRAY<STRUCT<value: STRING>>, "
        "storageboxes BIGINT, iceboxboxes BIGINT, promocodes ARRAY<STRUCT<value: STRING>>, startingat TIMESTAMP, "
        "rate STRING, price BIGINT, quantity BIGINT, "
        "user STRUCT<_id: STRING, email: STRING, firstname: STRING, lastname: STRING>, "
        "coupon STRUCT<_id: STRING, type: STRING, channel: STRING, code: STRING, discountpercentage: DOUBLE, "
        "combodiscountedcount: BIGINT, freedelivery: BOOLEAN, message: STRING>, "
        f"payment STRUCT<price: {MONEY}, paidprice: BIGINT>"
    ),
    "provider_objects": (
        "id STRING, object STRING, created TIMESTAMP, livemode BOOLEAN, email STRING, name STRING, currency STRING, "
        "balance BIGINT, discount STRUCT<customer: STRING, coupon: STRUCT<id: STRING, name: STRING, "
        "percent_off: DOUBLE, amount_off: BIGINT, currency: STRING, valid: BOOLEAN, created: TIMESTAMP>>, "
        "customer STRING, status STRING, canceled_at TIMESTAMP, quantity BIGINT, "
        "plan STRUCT<id: STRING, interval: STRING, interval_count: BIGINT, amount: BIGINT, currency: STRING>"
    ),
    "crm_companies": "id BIGINT, " + ", ".join(
        f"{name} STRUCT<value: {kind}>" for name, kind in (
            ("property_name", "STRING"), ("property_email", "STRING"), ("property_zip", "STRING"),
            ("property_lead_status", "STRING"), ("property_createdate", "TIMESTAMP"), ("lastmodifieddate", "TIMESTAMP"))),
    "ad_reports": (
        "report STRING, date TIMESTAMP, clicks BIGINT, impressions BIGINT, "
        "campaign_id BIGINT, campaign_name STRING, customer_id BIGINT, ad_network_type STRING, device STRING, "
        "campaign_budget_amount_micros BIGINT, campaign_budget_period STRING, cost_micros BIGINT, "
        "invalid_clicks BIGINT, all_conversions DOUBLE, all_conversions_value DOUBLE, conversions_value DOUBLE, "
        "interactions BIGINT, view_through_conversions BIGINT, engagements BIGINT, video_views BIGINT, "
        "interaction_rate DOUBLE, average_cost DOUBLE, average_cpc DOUBLE, average_cpe DOUBLE, average_cpm DOUBLE, "
        "average_cpv DOUBLE, data_source_type STRING, cost DOUBLE, " + ", ".join(
            f"{name}__{platform} {kind}" for platform in ("facebook_ads", "adwords") for name, kind in AD_METRICS)
        + ", link_clicks__facebook_ads BIGINT, website_purchases__facebook_ads BIGINT, "
          "website_subscriptions__facebook_ads BIGINT"
    ),
}

# Columns whose value identifies a record of the table (its first column).
KEYS = {name: ddl.split(" ", 1)[0] for name, ddl in DDL.items()}

SOURCES = tuple(DDL)

# The sources that reports are rebuilt from every night; their loads are audited.
AUDITED = tuple(name for name in DDL if name not in ("app_documents", "provider_objects", "crm_companies", "ad_reports"))


def schema(name: str) -> StructType:
    """The declared StructType of a raw source."""
    return StructType.fromDDL(DDL[name])
