"""URL filtering with rules and a Bloom filter cascade.

The hosts to block are encoded in a small filter that every task can carry.  A single
Bloom filter would also block some other hosts.  Since all hosts of the corpus are known,
a second filter lists exactly those, a third the blocked hosts that the second catches
by mistake, and so on until a level makes no mistake: the answer is then exact for every
host of the corpus, without a join.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.scratch import stored

# Words that mark a host as unwanted when they stand alone between dots and hyphens:
# gambling, adult content, advertising, link farms and drug shops.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "farm", "pills", "poker", "porn", "sex", "spam", "track",
                  "viagra", "xxx")
# A host is an affiliate farm if most of its pages, and this many at least, were found through paid links:
# addresses with one of these parameters.
AFFILIATE_PARAMETERS = ("aff", "affiliate", "partner", "ref", "referrer")
FARM_PAGES, FARM_SHARE = 5, 0.5
# No filter that travels with the tasks is larger; more hosts are dealt over more filters.
MOST_FILTER_BYTES = 16 << 20


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` of ``url``; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def unwanted_hosts(pages: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Every ``host`` of ``pages(host, url)`` once, with ``listed``: whether it is an affiliate farm or
    has an unwanted word in its name."""
    paid = F.coalesce(F.col("url").rlike(rf"[?&]({'|'.join(AFFILIATE_PARAMETERS)})="), F.lit(False))
    named = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))
    farm = (F.count("*") >= FARM_PAGES) & (F.avg(paid.cast("int")) > FARM_SHARE) & (F.col("host") != "")
    return pages.groupBy("host").agg(farm.alias("farm")).select("host", (F.col("farm") | named).alias("listed"))


def _fitting_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        own_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(own_host & F.col("path").startswith(rule.path), F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass(frozen=True)
class _Level:
    bits: int
    hashes: int
    seed: int

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed), F.lit(i), key), F.lit(self.bits)) for i in range(self.hashes)]


class FilterCascade:
    """Exact membership in a set of keys, for all keys it was built with."""

    def __init__(self, levels: list[tuple[_Level, str]]):
        self.levels = levels

    @classmethod
    def build(cls, keys: DataFrame) -> FilterCascade:
        """From ``keys(key, listed)``, each key once.

        Odd levels hold listed keys, even levels others.  Every level halves the keys
        that are still mistaken, so their number grows with the logarithm of the keys."""
        levels: list[tuple[_Level, str]] = []
        while True:
            inside = F.col("listed") if len(levels) % 2 == 0 else ~F.col("listed")
            members, others = _sizes(keys, inside)
            if not members:
                return cls(levels)
            level = _Level(_bits(members, others, not levels), 1 if levels else _hashes(members, others), len(levels))
            levels.append((level, _filled(keys.where(inside), level)))
            caught = _holds(F.col("key"), *levels[-1])
            keys = stored(keys.where(inside | caught), "keys")

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first level without it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for number, level in reversed(list(enumerate(self.levels, start=1))):
            answer = F.when(_holds(key, *level), answer).otherwise(F.lit(number % 2 == 0))
        return answer


def _sizes(keys: DataFrame, inside: Column) -> tuple[int, int]:
    """Keys ``inside`` and others."""
    row = keys.agg(F.count_if(inside), F.count_if(~inside)).first()
    return row[0], row[1]


def _hashes(members: int, others: int) -> int:
    """Hashes of the first level, which lets through about as many others as it has members."""
    return max(1, min(16, math.ceil(math.log2(max(others, 1) / max(members, 1) + 1))))


def _bits(members: int, others: int, first: bool) -> int:
    return 64 * math.ceil(members * (_hashes(members, others) if first else 1) / math.log(2) / 64)


def _filled(members: DataFrame, level: _Level) -> str:
    """The level's bits as comma-separated 64-bit words."""
    places = members.select(F.explode(F.array(*level.places(F.col("key")))).alias("place"))
    words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()
    out = [0] * (level.bits // 64)
    for word, bits in words:
        out[word] = bits
    return ",".join(map(str, out))


def _holds(key: Column, level: _Level, words: str) -> Column:
    table = F.split(F.lit(words), ",").cast("array<bigint>")  # folded to a constant by the optimizer
    return F.forall(F.array(*level.places(key)), lambda place: F.getbit(
        F.get(table, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...], hosts: DataFrame | None = None,
                most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides.  Without one, listed hosts are blocked: those of
    ``hosts(host, listed)``, which holds every host of the pages once, or by default the
    unwanted ones.  A null or malformed ``url`` has an empty host; repeated rows get equal
    verdicts.  Columns of ``pages`` with the names of the four results are replaced, all others kept.

    Hosts are dealt by hash over as many cascades as keep each filter within
    ``most_filter_bytes``; each cascade judges the pages of its own hosts."""
    split = with_host_and_path(pages)
    keys = stored((unwanted_hosts(split) if hosts is None else hosts).select(F.col("host").alias("key"), "listed"), "hosts")
    parts = max(1, math.ceil(_bits(*_sizes(keys, F.col("listed")), True) / (8 * most_filter_bytes)))
    fitting = _fitting_rule(rules)

    def judged(part: int) -> DataFrame:
        mine = lambda key: F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)) == part
        cascade = FilterCascade.build(keys.where(mine(F.col("key"))))
        listed = F.when(cascade.contains(F.col("host")), "block").otherwise("allow")
        return split.where(mine(F.col("host"))).withColumns(
            {"rule": fitting["name"], "verdict": F.coalesce(fitting["verdict"], listed)})

    return reduce(DataFrame.union, map(judged, range(parts)))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all page URLs."""
    rules = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judged_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
