"""Every derived table with the tables it is built from.

A step names its inputs: tables of other steps, raw sources, or ``sources`` for all of them.  The
nightly rebuild puts the steps in order.  Tables that many others read (order items,
allocations, charge components, events) are thus computed once and stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.plans.customers import accounts, billing_check, identities, pauses, profiles, recurring_revenue, subscriptions
from tideline.plans.finance import charges, invoices, ledger, payment_trail, promotions, reconciliation
from tideline.plans.marketing import ads, customer_value, daily, returns
from tideline.plans.orders import affinity, allergies, allocation, items, reports
from tideline.plans.places import crm, performance, points, promo_codes
from tideline.plans.retention import churn, cohorts, facts, history
from tideline.plans.supply import demand, scores, stock
from tideline.plans.web import events, funnels
from tideline.settings import DEFAULTS


@dataclass(frozen=True)
class Step:
    """``build`` takes the inputs in their order and, if ``dated``, the day of the rebuild after them."""

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated: bool = False
    partition_by: str | None = None


def step(name: str, build: Callable[..., DataFrame], *inputs: str, dated: bool = False, partition_by: str | None = None) -> Step:
    return Step(name, build, inputs, dated, partition_by)


# Tables that others are built from.  The wide ones keep columns that no report shows.
CENTRAL = (
    step("order_items_wide", items.newest_items, "sale_docs"),
    step("allocation", allocation.allocate, "order_items_wide"),
    step("allocation_all_statuses", lambda rows: allocation.allocate(rows, paid_only=False), "order_items_wide"),
    step("sales", history.dated_allocation, "allocation"),
    step("order_history", history.order_history, "allocation"),
    step("classified_charges", charges.classify_charges, "charges", "invoice_lines", "subscription_log"),
    step("charge_components_wide", charges.split_components, "classified_charges", "postcode_areas"),
    step("live_invoice_items", invoices.live_invoice_items_of, "invoice_lines"),
    step("events", lambda rows, day: events.load_events(rows, as_of=day), "web_events", dated=True, partition_by="event_day"),
    step("checkout_steps", events.checkout_steps_of, "events"),
    step("allocated_items", stock.allocated_items, "order_items_wide", "offering_docs"),
)

ORDERS = (
    step("order_items", items.project_order_items, "order_items_wide"),
    step("revenue_allocation", lambda rows: rows.select(*allocation.COLUMNS), "allocation"),
    step("product_sales", reports.product_sales_of, "order_items_wide"),
    step("sales_by_product_place", reports.sales_by_product_place_of, "order_items_wide"),
    step("baskets_by_place", reports.baskets_by_place_of, "order_items_wide"),
    step("partial_refunds", reports.partial_refunds_of, "sale_docs"),
    step("box_choice_counts", reports.box_choice_counts_of, "order_items_wide"),
    step("order_coupon_usage", reports.order_coupon_usage_of, "sale_docs"),
    step("daily_order_value", reports.daily_order_value_of, "order_items_wide"),
    step("repeat_purchase", reports.repeat_purchase_of, "allocation"),
    step("daily_revenue", reports.daily_revenue_of, "allocation_all_statuses"),
    step("regional_revenue", reports.regional_revenue_of, "allocation_all_statuses", "pickup_points", "postcode_areas"),
    step("refund_reasons_monthly", reports.refund_reasons_monthly_of, "sale_docs"),
    step("delivery_lead_times", reports.delivery_lead_times_of, "sale_docs"),
    step("product_refund_rates", reports.product_refund_rates_of, "order_items_wide"),
    step("allergy_conflicts", allergies.allergy_conflicts_of, "sale_docs", "subscription_log"),
    step("product_affinity", affinity.paid_product_affinity_of, "order_items_wide"),
)

FINANCE = (
    step("charge_classification", lambda rows: rows.select(*charges.CLASSIFICATION_COLUMNS), "classified_charges"),
    step("charge_components", lambda rows: rows.select(*charges.COMPONENT_COLUMNS), "charge_components_wide"),
    step("global_sales", lambda rows: rows.where("amount_cents > 0"), "charge_components"),
    step("period_payments", lambda rows: charges.period_payments_of(rows, *charges.DEFAULT_PERIOD), "charge_components_wide"),
    step("place_payments", charges.place_payments_of, "charge_components_wide", "pickup_points"),
    step("new_vs_returning", charges.new_vs_returning_of, "charge_components_wide"),
    step("coupon_refund_daily", charges.coupon_refund_daily_of, "live_invoice_items", "charge_components_wide"),
    step("payment_customer_kpis", charges.payment_customer_kpis_of, "charge_components_wide", "app_accounts", dated=True),
    step("charge_intervals", charges.charge_intervals_of, "classified_charges", "app_accounts"),
    step("payment_ltv", charges.payment_ltv_of, "charge_intervals"),
    step("charge_cohort_retention", lambda rows: charges.cohort_retention(rows, "customer", "charge_date"), "classified_charges"),
    step("spend_across_cutover", lambda paid, sold: charges.spend_across_cutover_of(paid, sold, DEFAULTS.cutover),
         "charges", "order_items_wide"),
    step("revenue_reconciliation", lambda parts, sold, billed: reconciliation.reconcile(
        parts, sold, invoices.coupon_items(billed), DEFAULTS.cutover), "charge_components_wide", "allocation", "live_invoice_items"),
    step("daily_balance_ledger", ledger.daily_balance_of, "ledger_entries"),
    step("balance_entries", lambda rows: ledger.dated_entries(rows).withColumn("month", F.trunc("day", "month")),
         "ledger_entries", partition_by="month"),
    step("daily_coupons", invoices.daily_coupons_of, "live_invoice_items"),
    step("customer_coupons", invoices.customer_coupons_of, "live_invoice_items"),
    step("coupon_sales", invoices.coupon_sales_of, "allocation", "live_invoice_items"),
    step("charge_promotions", invoices.charge_promotions_of, "charges", "live_invoice_items"),
    step("latest_coupon_usage", promotions.latest_coupon_usage_of, "app_documents"),
    step("gift_card_balances", promotions.gift_card_balances_of, "app_documents"),
    step("active_discounts", promotions.active_discounts_of, "provider_objects"),
    step("payment_trail", payment_trail.payment_trail_of, "sale_docs", "charges", "ledger_entries"),
    step("coupon_effectiveness", promotions.coupon_effectiveness_of, "sale_docs"),
)

CUSTOMERS = (
    step("user_directory", accounts.user_directory_of, "app_accounts"),
    step("display_names", accounts.display_names_of, "app_accounts"),
    step("referral_tree_size", lambda rows: accounts.referral_tree_size_of(rows.sparkSession, rows), "app_accounts"),
    step("customer_identities", lambda src: identities.customer_identities_of(identities.identifier_rows(src)), "sources"),
    step("subscription_versions", subscriptions.subscription_versions_of, "subscription_log", dated=True),
    step("current_subscriptions", subscriptions.current_subscriptions_of, "subscription_log"),
    step("subscriber_status", subscriptions.subscriber_status_of, "app_accounts", "subscription_log"),
    step("latest_subscription_flags", subscriptions.latest_subscription_flags_of, "subscription_log"),
    step("cancellations", subscriptions.cancellations_of, "subscription_log"),
    step("primary_subscription", subscriptions.primary_subscription_of, "subscription_log", dated=True),
    step("active_subscriptions_monthly", subscriptions.active_subscriptions_monthly_of, "subscription_log", dated=True),
    step("place_subscriber_flow", subscriptions.place_subscriber_flow_of, "subscription_log", dated=True),
    step("subscription_pauses", lambda log, moved: pauses.subscription_pauses_of(pauses.version_times(log, moved)),
         "subscription_log", "app_documents"),
    step("recurring_revenue_movements", lambda log, moved: recurring_revenue.recurring_revenue_movements_of(
        recurring_revenue.monthly_worth_of(log, moved)), "subscription_log", "app_documents"),
    step("subscription_reconciliation", billing_check.subscription_reconciliation_of, "subscription_log", "provider_objects"),
    step("customer_360", lambda src, sold, shares, parts, day: profiles.customer_360_of(
        src, day, items=sold, allocation=shares, components=parts),
        "sources", "order_items_wide", "allocation", "charge_components_wide", dated=True),
    step("customer_segments", lambda src, people, day: profiles.customer_segments_of(people, profiles.place_facts(src, day)),
         "sources", "customer_360", dated=True),
    step("helpdesk_profiles", profiles.helpdesk_profiles_of, "customer_360", "customer_segments"),
)

RETENTION = (
    step("customer_order_history", lambda rows: rows.select(*history.ORDER_COLUMNS), "order_history"),
    step("transaction_phases", lambda rows, day: history.transaction_phases_of(rows, day), "order_history", dated=True),
    step("sales_fact", lambda src, shares, day: facts.sales_fact_of(src, day, allocation=shares), "sources", "allocation", dated=True),
    step("order_cohort_retention", cohorts.order_cohort_retention_of, "sales"),
    step("cohort_sales", cohorts.cohort_sales_of, "sales", "app_accounts", "customer_coupons"),
    step("monthly_retention_ltv", cohorts.monthly_retention_ltv_of, "sales"),
    step("daily_acquisition", cohorts.daily_acquisition_of, "sales"),
    step("daily_subscriber_mix", cohorts.daily_subscriber_mix_of, "order_items_wide"),
    # The one table that grows by a row a day instead of being replaced.
    step("returning_snapshot", lambda rows, folder, day: cohorts.append_returning_snapshot(
        rows.sparkSession, rows, day, f"{folder}/returning_snapshot"), "sales", "history", dated=True),
    step("churn_risk_scores", lambda rows, log, day: churn.churn_risk_scores_of(
        rows, churn.subscribers_by_month(log, day), day), "sales", "subscription_log", dated=True),
)

WEB = (
    step("event_param_columns", events.event_param_columns_of, "web_events"),
    step("daily_visitors", events.daily_visitors_of, "events"),
    step("event_reach", events.event_reach_of, "events"),
    step("approx_daily_reach", events.approx_daily_reach_of, "events"),
    step("interaction_funnel", events.interaction_funnel_of, "events"),
    step("landing_pages", events.landing_pages_of, "events"),
    step("page_views", events.page_views_of, "events"),
    step("identified_traffic", events.identified_traffic_of, "events"),
    step("acquisition_channels", events.acquisition_channels_of, "events"),
    step("web_transactions", events.web_transactions_of, "events"),
    step("step_funnels", funnels.step_funnels_of, "checkout_steps"),
    step("shop_funnel_by_channel", funnels.shop_funnel_by_channel_of, "checkout_steps"),
    step("funnels_by_channel", funnels.funnels_by_channel_of, "checkout_steps"),
)

PLACES_SUPPLY_MARKETING = (
    step("place_directory", points.place_directory_of, "pickup_points"),
    step("place_dimension", points.place_dimension_of, "pickup_points", "postcode_areas", dated=True),
    step("crm_places", points.crm_places_of, "pickup_points"),
    step("place_performance", performance.place_performance_of, "pickup_points", "allocation", "subscription_log", "sale_docs"),
    step("place_capacity", performance.place_capacity_of, "sale_docs", "app_documents"),
    step("place_promo_usage", promo_codes.place_promo_usage_of, "app_documents", "live_invoice_items", "pickup_points"),
    step("crm_lead_status", lambda rows, places: crm.crm_lead_status_of(crm.companies_of(rows), places), "crm_companies", "pickup_points"),
    step("partner_audit", lambda rows, places: crm.partner_audit_of(crm.companies_of(rows), places), "crm_companies", "pickup_points"),
    step("stock_lot_directory", stock.stock_lot_directory_of, "stock_lots"),
    step("supplier_directory", stock.supplier_directory_of, "stock_lots"),
    step("sale_allocations", lambda rows: rows.select(*stock.SALE_ALLOCATION_COLUMNS).distinct(), "allocated_items"),
    step("stock_consumption", stock.stock_consumption_of, "allocated_items", "stock_lots"),
    step("procurement_costs", stock.procurement_costs_of, "order_items_wide"),
    step("product_catalog", stock.product_catalog_of, "app_documents", "stock_lots"),
    step("basket_scores", scores.basket_scores_of, "order_items_wide", "quality_scores"),
    step("product_variants", scores.product_variants_of, "order_items_wide", "quality_scores"),
    step("product_demand_forecast", lambda rows, day: demand.product_demand_forecast_of(demand.weekly_units_of(rows, day), day),
         "sale_docs", dated=True),
    step("campaign_performance", ads.campaign_performance_of, "ad_reports"),
    step("unified_media", ads.unified_media_of, "ad_reports"),
    step("campaign_return", returns.campaign_return_of, "ad_reports", "web_events"),
    step("channel_customer_value", customer_value.channel_customer_value_of, "web_events", "sale_docs"),
    step("marketing_daily", daily.marketing_daily_of, "daily_order_value", "daily_subscriber_mix", "daily_visitors", "returning_snapshot"),
)

STEPS = CENTRAL + ORDERS + FINANCE + CUSTOMERS + RETENTION + WEB + PLACES_SUPPLY_MARKETING
