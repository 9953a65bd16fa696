"""App accounts: the user directory, display names and referral trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import utc_date
from tideline.functions.nested import unwrap
from tideline.functions.text import capitalize_words, is_landline, normalize_phone
from tideline.session import shared_dir
from tideline.settings import DEFAULTS, Settings
from tideline.sources.readers import Sources


def distinct_accounts(app_accounts: DataFrame) -> DataFrame:
    """One row per account id (rows sharing an id are copies of one record)."""
    return app_accounts.dropDuplicates(["_id"])


def user_directory_of(app_accounts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per user and referred user (NULL when none), with creation date
    and the phone split into landline and mobile in international form."""
    users = distinct_accounts(app_accounts)
    godsons = F.array_compact(F.array_distinct(unwrap(F.col("godsons"))))
    phone = normalize_phone(F.col("phone"), settings.phone_prefix)
    landline = is_landline(F.col("phone"))
    return users.select(
        F.col("_id").alias("user_id"), F.explode_outer(godsons).alias("godson"), "customer", "formula",
        "firstname", "lastname", "role", "email", "godfather", utc_date(F.col("createdat")).alias("created_date"),
        F.when(landline, phone).alias("phone_landline"), F.when(~landline, phone).alias("phone_mobile"))


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and referred user (NULL when none), with creation date and the phone split into
    landline and mobile in international form."""
    return user_directory_of(Sources(spark, root).app_accounts)


def display_names_of(app_accounts: DataFrame) -> DataFrame:
    """The three display forms of a user's name: 'LAST First', 'First Last'
    and 'First L'.  A missing part makes the form NULL."""
    users = distinct_accounts(app_accounts)
    first = capitalize_words(F.col("firstname"))
    last = capitalize_words(F.col("lastname"))
    return users.select(
        F.col("_id").alias("user_id"),
        F.concat(F.upper(F.col("lastname")), F.lit(" "), first).alias("name_upper"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        F.concat(first, F.lit(" "), F.substring(last, 1, 1)).alias("short_name"))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """The three display forms of a user's name: 'LAST First', 'First Last' and 'First L'. A missing part makes
    the form NULL."""
    return display_names_of(Sources(spark, root).app_accounts)


def referral_edges(app_accounts: DataFrame) -> DataFrame:
    """Distinct (referrer, referred) pairs between known accounts."""
    users = distinct_accounts(app_accounts)
    edges = users.select(F.col("_id").alias("src"), F.explode(unwrap(F.col("godsons"))).alias("dst"))
    known = users.select(F.col("_id").alias("dst"))
    return edges.join(known, "dst", "left_semi").distinct()


def referral_reach(spark: SparkSession, edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every (user, descendant, shortest depth) of the referral graph.

    Breadth-first expansion: each round joins the newest pairs to the edges and
    keeps pairs not reached before.  Rounds run until no new pair appears, so
    their number is the graph's depth, not its size; each round's result is
    checkpointed in the shared folder to keep the plan short."""
    shared_dir(spark)
    edges = edges.select("src", "dst").checkpoint()
    reach = edges.select("src", "dst", F.lit(1).alias("depth")).checkpoint()
    frontier = reach
    depth = 1
    while max_depth is None or depth < max_depth:
        step = (frontier.select("src", F.col("dst").alias("via"))
                .join(edges.select(F.col("src").alias("via"), "dst"), "via")
                .select("src", "dst").distinct())
        new = step.join(reach, ["src", "dst"], "left_anti").withColumn("depth", F.lit(depth + 1)).checkpoint()
        if new.isEmpty():
            break
        reach = reach.unionByName(new).checkpoint()
        frontier = new
        depth += 1
    return reach


def referral_tree_size_of(spark: SparkSession, app_accounts: DataFrame) -> DataFrame:
    """Per user: direct referrals, all descendants at any depth (the user itself
    excluded, even inside a cycle) and the depth of the tree."""
    reach = referral_reach(spark, referral_edges(app_accounts)).where(F.col("src") != F.col("dst"))
    per_user = reach.groupBy(F.col("src").alias("user_id")).agg(
        F.countDistinct(F.when(F.col("depth") == 1, F.col("dst"))).alias("direct"),
        F.countDistinct("dst").alias("descendants"), F.max("depth").alias("depth"))
    users = distinct_accounts(app_accounts).select(F.col("_id").alias("user_id"))
    out = users.join(per_user, "user_id", "left")
    return out.select("user_id", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
                      F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                      F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def referral_tree_size(spark: SparkSession, root: str) -> DataFrame:
    """Per user: direct referrals, all descendants at any depth (the user itself excluded, even inside a cycle)
    and the depth of the tree."""
    return referral_tree_size_of(spark, Sources(spark, root).app_accounts)
