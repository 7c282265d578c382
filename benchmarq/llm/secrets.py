"""Secrets in texts: fixed patterns, and character chains that look random.

Two Markov models give the chance of each character after the one before it, one for random strings and one
for ordinary identifiers. A string whose likelihood under the first is far above that under the second counts as a
secret. All work on texts uses Spark's built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.tables import only

#: Names of secrets in either case; the first letters stand apart because that lets Java search faster.
NAMES = "([pP](?i:assword|asswd)|[sS](?i:ecret)|[tT](?i:oken)|[aA](?i:pi_?key))"
ASSIGNED = NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = {"assign": (ASSIGNED, 2, 8), "access": (ACCESS_KEY, 0, 16), "hex": (HEX, 0, 32)}
LETTERS = "A-Za-z0-9+/_=-"
#: A whole string of 16 characters or more with a digit and a letter.
CHAIN = rf"(?<![{LETTERS}])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[{LETTERS}]{{16,}}+"
SYMBOLS = 65  # different characters in a chain
CODES = 128


def places(text: Column, pattern: str, group: int) -> Column:
    """All matches from left to right as structs of start, end (in code points) and the group's text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), part.alias("part"))
    none = F.array().cast("array<struct<start: int, end: int, part: string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["part"].alias("part"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: F.filter(done["spans"], lambda x: x["part"].isNotNull()))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def fixed_places(text: Column, kind: str) -> Column:
    """The matches of a fixed pattern whose group is long enough."""
    pattern, group, least = KINDS[kind]
    return F.filter(places(text, pattern, group), lambda x: F.length(x["part"]) >= least)


def pair_counts(strings: DataFrame) -> DataFrame:
    """How often each character follows another: a, b (codes), n. strings has value."""
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.explode(F.arrays_zip(F.slice(codes, F.lit(1), F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b")))
    different = strings.where(F.length("value") > 1).groupBy("value").count()
    return different.select("count", pairs.alias("x")).groupBy("x.a", "x.b").agg(F.sum("count").alias("n"))


def ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """log P(b after a | random) - log P(b after a | ordinary), at a * CODES + b.

    At most SYMBOLS squared counts of each model reach the driver."""
    logs = []
    for strings in (random, ordinary):
        counts = {(r["a"], r["b"]): r["n"] for r in pair_counts(strings).collect()}
        total = [0] * CODES
        for (a, _), n in counts.items():
            total[a] += n
        logs.append([math.log((counts.get((a, b), 0) + 1) / (total[a] + SYMBOLS)) for a in range(CODES) for b in range(CODES)])
    return [x - y for x, y in zip(*logs)]


def train(documents: DataFrame, most: int) -> list[float]:
    """Fit both models on at most about most documents, chosen by a hash of doc_id.

    The labels come from the fixed patterns: what they match is random, all other strings are ordinary."""
    documents = only(documents)
    share = max(1, math.ceil(documents.count() / most))
    text = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(F.coalesce("text", F.lit("")).alias("text"))
    secret = F.concat(*(F.transform(fixed_places(F.col("text"), kind), lambda x: x["part"]) for kind in KINDS))
    rest = F.col("text")
    for pattern, _, _ in KINDS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    ordinary = F.regexp_extract_all(rest, F.lit(rf"[{LETTERS}]{{2,}}"), F.lit(0))
    strings = lambda values: text.select(F.explode(values).alias("found")).select(F.explode(F.regexp_extract_all("found", F.lit(rf"[{LETTERS}]+"), F.lit(0))).alias("value"))
    return ratios(strings(secret), strings(ordinary))


def find_secrets(documents: DataFrame, most: int = 4_000, least: float = 12.0) -> DataFrame:
    """All secrets in each text: doc_id and secrets, an array of start, kind, end, in order.

    Kinds are assign (a value of 8 characters or more after a word such as password), access, hex and
    random (a string of 16 characters or more that is exp(least) times as likely under the model of random
    strings). Places count code points; the end is exclusive. A random string that overlaps a match of a pattern
    is not given again. A null text counts as empty and has none. Other columns are ignored.
    """
    # one literal for the whole table, as a column for each number takes seconds to build
    table = F.split(F.lit(",".join(map(repr, train(documents, most)))), ",").cast("array<double>")

    def score(value: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        add = lambda s, c: F.struct(F.ascii(c).alias("last"), (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.get(table, s["last"] * CODES + F.ascii(c)))).alias("sum"))
        return F.aggregate(F.split(value, ""), start, add, lambda s: s["sum"])

    order = {kind: i for i, kind in enumerate([*KINDS, "random"])}

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(order[kind]).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    text = F.coalesce("text", F.lit(""))
    fixed = [spans(fixed_places(text, kind), kind) for kind in KINDS]
    found = only(documents).select("doc_id", F.concat(*fixed).alias("fixed"), places(text, CHAIN, 0).alias("chains"))
    apart = lambda x: ~F.exists("fixed", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    random = spans(F.filter("chains", lambda x: apart(x) & (score(x["part"]) >= least)), "random")
    return found.select("doc_id", F.transform(F.array_sort(F.concat("fixed", random)), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))).alias("secrets"))
