"""tideline: subscription-commerce analytics as Spark DataFrame jobs.

The package turns the raw exports of a seafood-box subscription shop (versioned
order documents, subscription and account records, payment-provider exports, a
balance ledger, web-analytics events and small lookups) into reporting tables:
revenue allocation and reconciliation, customer profiles and segments, cohort
retention and lifetime value, conversion funnels, promotions, pickup points and
supply.

Layout:

* ``tideline.sources``   declared schemas, readers and table writers
* ``tideline.functions`` column expressions (dates, text, nested arrays, money)
* ``tideline.operators`` reusable relational patterns (version reduction,
  per-key history, membership tests)
* ``tideline.plans``     the reporting jobs, one sub-package per domain
* ``tideline.streaming`` incremental versions of a few daily tables
"""

from tideline.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
