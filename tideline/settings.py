"""Business parameters shared by every job.

All values are plain data so that a job can be re-run with another reporting
date, VAT rate or threshold without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Settings:
    # Reporting date: "today" for recency, ages and day ranges.  Jobs take it as
    # a parameter; this default is the day after the last recorded activity.
    as_of: dt.date = dt.date(2025, 1, 1)
    # First day of the web-analytics history that is loaded.
    events_start: dt.date = dt.date(2022, 1, 1)
    # Instant at which billing moved from the payment provider's invoices to
    # the app's own order documents.
    cutover: dt.datetime = dt.datetime(2022, 6, 30, 0, 0, 0)
    # Reduced French VAT rate applied to food: amounts net of VAT = gross / 1.055.
    vat_divisor: float = 1.055
    # A customer without an order for more than this many days has churned.
    churn_days: int = 90
    # Days added to the shipping date to get the sale date.
    sale_date_offset_days: int = 1
    # Local calendar of the business.
    time_zone: str = "Europe/Paris"
    # International prefix put in front of national phone numbers.
    phone_prefix: str = "+33"
    # Name of the capital region in the postcode lookup.
    capital_region: str = "Capitale"
    # Base of the admin link printed next to a cancelled subscription.
    link_base: str = "https://admin.example.com/subscriptions/"
    # Coupon codes starting with this prefix are gift cards.
    gift_prefix: str = "CADEAU-"
    # E-mail domain of staff accounts (shortened in the help-desk view).
    staff_domain: str = "example.com"
    # Lifecycle thresholds, in euros of net revenue or counts.
    promoter_revenue: float = 2000.0
    promoter_box_nth: int = 25
    promoter_aov: float = 100.0
    promoter_referrals: int = 10
    mega_revenue: float = 4000.0
    mega_max_refunds: float = 200.0
    # Optional dictionary of coupon codes to their acquisition source.
    coupon_sources: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()
