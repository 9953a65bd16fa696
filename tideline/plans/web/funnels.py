"""Checkout funnels: visitors reaching each step, steps counted independently.

Step 0 of a funnel is an 'outsideFunnel' interaction with action 'step0' and
the funnel's name as label; step k (k >= 1) is an interaction of the funnel's
category labelled 'stepk'.  No order or time limit links the steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans.web.events import GROUP, checkout_steps_of, events
from tideline.settings import DEFAULTS

# Steps of each funnel.
FUNNELS = {
    "shopFunnel": tuple(range(0, 8)),
    "subscriptionFunnel": tuple(range(0, 7)) + (8, 9, 10),
    "lockerFunnel": (1, 2, 3),
    "plusFunnel": (4, 5, 6),
    "giftcardFunnel": (1, 2, 3, 4, 5),
}


def listed_steps(funnels: dict[str, tuple[int, ...]] = FUNNELS):
    return F.array(*[F.struct(F.lit(f).alias("funnel"), F.lit(s).alias("step"))
                     for f, steps in funnels.items() for s in steps])


def step_of(steps: DataFrame) -> DataFrame:
    """Each checkout row's (funnel, step), when it is a listed step.

    Labels are compared as text, so 'step01' or a label of any length is no step."""
    step0 = ((F.col("event_action") == "step0") & (F.col("checkout_category") == "outsideFunnel"))
    labels = F.create_map(*[F.lit(x) for k in sorted({s for own in FUNNELS.values() for s in own if s})
                            for x in (f"step{k}", k)])
    k = F.try_element_at(labels, F.col("event_label"))
    general = F.when(k.isNotNull(), F.struct(F.col("checkout_category").alias("funnel"), k.alias("step")))
    zero = F.when(step0, F.struct(F.col("event_label").alias("funnel"), F.lit(0).alias("step")))
    tagged = steps.select("*", F.explode(F.array_compact(F.array(zero, general))).alias("fs"))
    return tagged.where(F.array_contains(listed_steps(), F.col("fs"))) \
        .select("*", F.col("fs.funnel").alias("funnel"), F.col("fs.step").alias("step")).drop("fs")


def _funnel_counts(steps: DataFrame, dims: list[str], funnels: dict[str, tuple[int, ...]]) -> DataFrame:
    tagged = step_of(steps).where(F.col("funnel").isin(*funnels))
    counts = tagged.select(*dims, "funnel", "step", "user_pseudo_id").distinct() \
        .groupBy(*dims, "funnel", "step").agg(F.count(F.lit(1)).alias("visitors"))
    grid = steps.select(*dims).distinct().select(*dims, F.explode(listed_steps(funnels)).alias("fs")) \
        .select(*dims, F.col("fs.funnel").alias("funnel"), F.col("fs.step").alias("step"))
    keys = dims + ["funnel", "step"]
    joined = grid.join(counts, [grid[k].eqNullSafe(counts[k]) for k in keys], "left")
    return joined.select(*[grid[k] for k in keys], F.coalesce(counts["visitors"], F.lit(0)).cast("bigint")
                         .alias("visitors"))


def step_funnels_of(steps: DataFrame) -> DataFrame:
    """Visitors per (day, device, funnel, step) for every listed step of every
    funnel and every (day, device) with checkout activity."""
    return _funnel_counts(steps, ["event_day", "device_category"], FUNNELS)


def step_funnels(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                 as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Visitors per (day, device, funnel, step) for every listed step of every funnel and every (day, device)
    with checkout activity."""
    return step_funnels_of(checkout_steps_of(events(spark, root, start, as_of)))


def shop_funnel_by_channel_of(steps: DataFrame) -> DataFrame:
    """Shop funnel visitors per step by day, device and channel."""
    out = _funnel_counts(steps, GROUP, {"shopFunnel": FUNNELS["shopFunnel"]})
    return out.select(*GROUP, "step", "visitors")


def shop_funnel_by_channel(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                           as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Shop funnel visitors per step by day, device and channel."""
    return shop_funnel_by_channel_of(checkout_steps_of(events(spark, root, start, as_of)))


CHANNEL_FUNNELS = ("subscriptionFunnel", "plusFunnel", "giftcardFunnel")


def funnels_by_channel_of(steps: DataFrame) -> DataFrame:
    """Visitors per step of the subscription, add-on and gift card funnels by day,
    device and channel, for every group with checkout activity."""
    return _funnel_counts(steps, GROUP, {name: FUNNELS[name] for name in CHANNEL_FUNNELS})


def funnels_by_channel(spark: SparkSession, root: str, start: dt.date = DEFAULTS.events_start,
                       as_of: dt.date = DEFAULTS.as_of) -> DataFrame:
    """Subscription, add-on and gift card funnel visitors per step by day, device and channel."""
    return funnels_by_channel_of(checkout_steps_of(events(spark, root, start, as_of)))
