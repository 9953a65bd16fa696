"""Secrets in texts: known patterns, and random-looking strings by a test battery.

An unbroken string that no pattern explains is tested for randomness in the alphabet
it seems to be written in: are its characters used evenly (chi-squared), does it change
between the alphabet's halves as often as chance has it (runs), and are neighbours
unrelated (serial correlation, equal steps)?  Strings of the same alphabet and similar length are
judged together, so that among those reported the expected share of ordinary text stays
below a set rate; short strings, which prove little, need stronger evidence.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.scratch import stored


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: matches count if ``group`` has ``least`` characters."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    # The words' first two letters are looked for first: trying every word at every place is slow.
    Pattern("assign", r"(?=[PpSsTtAa][AaEeOoPp])"
                      r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                      r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    # With the least length in the pattern, no shorter match has to be collected.
    Pattern("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Pattern("hex", r"[0-9a-f]{16,}", 0, 16),
)


@dataclass(frozen=True)
class Encoding:
    """An alphabet, and how often two characters of ordinary text in it are equal."""

    name: str
    alphabet: str
    text_repeats: float


# The first encoding whose alphabet covers a string is taken for its own.
ENCODINGS = (
    Encoding("decimal", string.digits, 0.2),
    Encoding("hex", string.digits + "ABCDEF", 0.2),
    Encoding("base32", string.ascii_uppercase + "234567", 0.066),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.066),
    Encoding("base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", 0.066),
)
MOST_BITS = 60
BLOCK = 256
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements, the last one shorter."""
    # Within an array of one element the items are computed once, not for every block.
    return F.flatten(F.transform(F.array(items), lambda held: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(held) - 1) / BLOCK)), lambda i: F.slice(held, i * BLOCK + 1, BLOCK))))


def located(text: Column, regex: str, group: int = 0) -> Column:
    """All matches of ``regex`` from left to right: ``start``, ``end`` (in characters) and
    ``value`` (the given group).  Texts without a match skip the work.

    Appending copies an array, so matches are gathered in blocks: a text with a hundred
    thousand matches takes seconds."""
    # Each array takes a pass over the text, so the match itself is not collected a second time as the value.
    arrays = [F.split(text, regex, -1).alias("before"), F.regexp_extract_all(text, F.lit(regex), 0).alias("match")]
    if group:
        arrays.append(F.regexp_extract_all(text, F.lit(regex), F.lit(group)).alias("value"))
    matches, value = F.arrays_zip(*arrays), "value" if group else "match"
    none = F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["match"])
        return F.when(item["match"].isNull(), state).otherwise(F.struct(
            end.alias("at"), F.array_append(state["found"], F.struct(
                start.alias("start"), end.alias("end"), item[value].alias("value"))).alias("found")))

    def block(done: Column, items: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found"))
        return F.array_append(done, F.aggregate(items, start, step))

    first = F.array(F.struct(F.lit(0).alias("at"), none.alias("found")))
    found = F.aggregate(_blocks(matches), first, block)
    return F.when(text.rlike(regex), F.flatten(F.transform(found, lambda x: x["found"]))).otherwise(none)


def _apart(matches: Column, spans: Column) -> Column:
    """The matches that overlap none of the sorted spans, which are searched block by block."""
    blocks = F.transform(_blocks(spans), lambda own: F.struct(
        own.alias("spans"), F.get(own, 0)["start"].alias("start"), F.array_max(F.transform(own, lambda x: x["end"])).alias("end")))

    def meets(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (other["start"] < one["end"])

    # Again an array of one element, so the blocks are made once for all matches.
    return F.when(F.size(spans) == 0, matches).otherwise(F.flatten(F.transform(F.array(blocks), lambda known: F.filter(
        matches, lambda m: ~F.exists(known, lambda b: meets(b, m) & F.exists(b["spans"], lambda x: meets(x, m)))))))


def _pattern_spans(text: Column) -> Column:
    """Spans of all known patterns, in order of their starts, then of the patterns."""
    def spans(rank: int, p: Pattern) -> Column:
        kept = F.filter(located(text, p.regex, p.group), lambda m: F.length(m["value"]) >= p.least)
        return F.transform(kept, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(p.kind).alias("kind")))

    return F.array_sort(F.concat(*[spans(rank, p) for rank, p in enumerate(PATTERNS)])).cast(_SPAN)


def _unevenness(squares: Column | float, size: Column | int, e: Encoding) -> tuple[Column | float, Column | float]:
    """Chi-squared beyond that of ordinary text, and its variance, from the sum of the
    characters' squared counts."""
    base = len(e.alphabet)
    # Text repeats characters more than chance does: its chi-squared is this much greater.
    excess = size * (base * e.text_repeats - 1)
    return squares * base / size - size - (base - 1 + excess), 2 * (base - 1 + 2 * excess)


def least_length(e: Encoding, false_rate: float) -> int:
    """Length from which a string can be evident at all: that with the most even characters
    is found in ordinary text no more often than ``false_rate``."""
    base = len(e.alphabet)
    needed = min(math.ceil(-math.log2(false_rate)), MOST_BITS)
    size = 1
    while True:
        each, more = divmod(size, base)
        beyond, variance = _unevenness(more * (each + 1) ** 2 + (base - more) * each ** 2, size, e)
        if beyond < 0 and math.floor(beyond ** 2 / variance / 2 / math.log(2) + 1) >= needed:
            return size
        size += 1


def _bits(plain: Column, e: Encoding) -> Column:
    """The battery for one alphabet: ordinary text looks this random once in ``2 ** bits``
    strings at most; 0 if a test finds structure."""
    size, base, half = F.length(plain), len(e.alphabet), len(e.alphabet) // 2
    squares = F.aggregate(F.array(*map(F.lit, e.alphabet)), F.lit(0.0), lambda total, c: total + F.pow(
        (size - F.length(F.replace(plain, c, F.lit("")))).cast("double"), F.lit(2)))
    beyond, variance = _unevenness(squares, size, e)
    z = beyond / F.sqrt(variance)
    halves = F.translate(plain, e.alphabet, "0" * half + "1" * (base - half))
    changes = sum((size - F.length(F.replace(halves, F.lit(edge), F.lit("")))) / 2 for edge in ("01", "10"))
    turn = 2 * half * (base - half) / base ** 2
    runs = (changes - (size - 1) * turn) / F.sqrt((size - 1) * turn * (1 - turn))
    places = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(e.alphabet), c) - (base + 1) / 2)
    products = F.zip_with(places, F.slice(places, 2, size), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    serial = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) * 12 / (base ** 2 - 1) / F.sqrt(size)
    # Rows such as "abcdefgh" use their characters evenly, but go on in equal steps.
    steps = F.zip_with(F.slice(places, 2, size), places, lambda x, y: x - y)
    equal = F.size(F.filter(F.zip_with(F.slice(steps, 2, size), steps, lambda x, y: x == y), lambda same: same))
    bits = F.floor(F.least(z * z / 2 / F.log(F.lit(2.0)) + 1, F.lit(float(MOST_BITS))))
    return F.when((z < 0) & (F.abs(runs) < 4) & (F.abs(serial) < 4) & (equal * 2 < size), bits).otherwise(0).cast("int")


def _evidence(plain: Column, least: list[int]) -> Column:
    """``class`` (encoding and length) and ``bits`` of a string without ``-`` and ``_``; null if it is
    shorter than the ``least`` length of its encoding."""
    result = F.lit(None)
    for code, e in reversed(list(enumerate(ENCODINGS))):
        # Half octaves, so that the many short strings don't decide about longer ones.
        length_class = F.floor(F.log2(F.length(plain)) * 2) * len(ENCODINGS) + code
        result = F.when(plain.rlike(f"^[{e.alphabet}]+$"), F.when(F.length(plain) >= least[code], F.struct(
            length_class.cast("int").alias("class"), _bits(plain, e).alias("bits")))).otherwise(result)
    return result


def _random_spans(text: Column, base: Column, false_rate: float) -> Column:
    """Unbroken strings outside the known patterns that are long enough to be evident, with
    their evidence."""
    least = [least_length(e, false_rate) for e in ENCODINGS]
    lengths = dict(zip((e.name for e in ENCODINGS), least))
    # Most words are in lower case and too short for their encoding.
    words = min(lengths["decimal"], lengths["base36"]) - 1
    # Listed characters are looked up in a table at once, ranges are compared one after the other.
    lower = string.ascii_lowercase + string.digits
    every = f"[{lower}{string.ascii_uppercase}+/_-]"
    candidate = f"(?<!{every})(?![{lower}]{{1,{words}}}(?!{every})){every}{{{min(least)},}}"
    free = _apart(located(text, candidate), base)
    # Replaced here and not in the tests, which read a string for each character of its alphabet.
    plain = F.transform(free, lambda m: F.struct(m["start"], m["end"], F.translate(m["value"], "-_", "+/").alias("plain")))
    tested = F.transform(plain, lambda m: F.struct(m["start"], m["end"], _evidence(m["plain"], least).alias("evidence")))
    return F.filter(tested, lambda m: m["evidence"].isNotNull())


def _thresholds(scanned: DataFrame, false_rate: float) -> DataFrame:
    """Per class, the least evidence at which reports keep the false-discovery rate.

    The step-up rule on counts per class and whole bit: a few thousand rows at most."""
    counts = scanned.select(F.explode("strings.evidence").alias("e")).groupBy("e.class", "e.bits").count()
    down = Window.partitionBy("class").orderBy(F.desc("bits"))
    total = F.sum("count").over(Window.partitionBy("class"))
    expected = total * F.pow(F.lit(2.0), -F.col("bits"))
    return counts.withColumn("fits", expected <= F.sum("count").over(down) * false_rate).where(
        "fits and bits > 0").groupBy("class").agg(F.min("bits").alias("least"))


def find_secrets(docs: DataFrame, false_rate: float = 0.01) -> DataFrame:
    """Secrets of every text: ``doc_id``, ``base`` (pattern matches) and ``spans`` (those and
    random strings), each an array of ``start``, ``end`` and ``kind`` in order of ``start``; positions
    count characters, ends are exclusive.

    Null and empty texts have none.  Rows are scanned one by one, so repeated rows get
    equal results; only counts of evidence are shuffled."""
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select("doc_id", text.alias("text")).withColumn("base", _pattern_spans(F.col("text"))).select(
        "doc_id", "base", _random_spans(F.col("text"), F.col("base"), false_rate).alias("strings"))
    scanned = stored(scanned, "secrets")
    limits = _thresholds(scanned, false_rate).agg(
        F.map_from_entries(F.collect_list(F.struct("class", "least"))).alias("limits")).first()["limits"]
    limits = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    found = F.expr("cast(array() as array<struct<start: int, end: int, evidence: struct<class: int, bits: int>>>)") \
        if limits is None else F.filter("strings", lambda s: F.coalesce(
            s["evidence"]["bits"] >= F.try_element_at(limits, s["evidence"]["class"]), F.lit(False)))
    extra = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), s["end"].alias("end"),
        F.lit("random").alias("kind")))
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", extra.cast(_SPAN))).alias("spans"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts per pattern, a digest of the pattern matches and all
    spans as text."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", *[count(p.kind) for p in PATTERNS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
