"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule rejects documents in which some share is at or above a cutoff. Labelled documents show, for every
cutoff, how many good and bad ones it would reject. A cutoff may be used if an exact binomial test
shows that it rejects less than the allowed share of good documents; the tests' levels are
divided by the number of all tests, so that all cutoffs hold at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.words import BYTE_VALUE, SPACE, RollingHash, Texts, mix, texts, windows_inside, words

SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
CUTOFFS = 40  # a rule's cutoffs are 1/40, 2/40, ... 1
#: A rule's share: what is counted, and out of what.
RULES = {"symbols": ("n_symbols", "word_chars"), "repeats": ("n_repeat_words", "n_words"), "same_lines": ("n_dup_lines", "n_lines"), "capitals": ("n_capitals", "word_chars")}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def _per_text(mark: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(mark, dtype=np.int64)]
    return total[bounds[1:]] - total[bounds[:-1]]


def counts(x: Texts) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    n, found = len(x), words(x)
    filled = ~SPACE[x.data]
    # lines with a word, and those equal to an earlier one
    breaks = np.flatnonzero(x.data == 10)
    starts = np.unique(np.r_[x.bounds[:-1], breaks + 1])
    starts = starts[starts < len(x.data)]
    ends = np.minimum(np.r_[starts[1:], len(x.data)], len(x.data))
    ends = ends - (x.data[ends - 1] == 10) if len(ends) else ends
    with_word = np.r_[0, np.cumsum(filled)]
    held = with_word[ends] > with_word[starts]
    starts, ends = starts[held], ends[held]
    owner = np.searchsorted(x.bounds, starts, "right") - 1
    lines = np.bincount(owner, minlength=n)
    _, first = np.unique(RollingHash(BYTE_VALUE[x.data]).of(starts, ends) ^ mix(owner.astype(np.uint64)), return_index=True)
    # words in windows of eight that stand twice or more in the text
    at = windows_inside(found.bounds, 8)
    owners = found.owner()
    _, same, seen = np.unique(RollingHash(found.hashes).windows(8)[at] ^ mix(owners[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[seen[same] > 1] if len(at) else at
    change = np.zeros(len(found.starts) + 1, np.int64)
    change[again] += 1
    np.add.at(change, again + 8, -1)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": _per_text(filled & ((x.data & 0xC0) != 0x80), x.bounds),
        "n_symbols": _per_text(SYMBOL[x.data], x.bounds),
        "n_capitals": _per_text(CAPITAL[x.data], x.bounds),
        "n_lines": lines,
        "n_dup_lines": lines - np.bincount(owner[first], minlength=n),
        "n_repeat_words": _per_text(np.cumsum(change[:-1]) > 0, found.bounds),
    }


def measure(documents: DataFrame, stratum: Column) -> DataFrame:
    """Each document's counts: row (all its columns), doc_id, stratum and COUNTS. A null text counts as
    empty, a null stratum as ''."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in texts(batch.column(3)):
                kept = [batch.column(k).slice(x.first, len(x)) for k in range(3)]
                found = counts(x)
                yield pa.record_batch([*kept, *(pa.array(found[k].astype(np.int64)) for k in COUNTS)], names=["row", "doc_id", "stratum", *COUNTS])

    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"), F.col("text").cast("string").alias("text"))
    kinds = ", ".join(f"{k} long" for k in COUNTS)
    return rows.mapInArrow(find, f"row {rows.schema['row'].dataType.simpleString()}, doc_id long, stratum string, {kinds}")


def step(rule: str) -> Column:
    """The number of cutoffs that the rule's share reaches."""
    count, of = RULES[rule]
    return F.when(F.col(of) > 0, F.least(F.lit(CUTOFFS), F.floor(CUTOFFS * F.col(count) / F.col(of)))).otherwise(0).cast("int")


def chance_of_so_few(rejected: int, good: int, share: float) -> float:
    """The chance that at most so many of the good are rejected if the true share is as given."""
    log = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(share) + (good - k) * math.log1p(-share) for k in range(rejected + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.04, doubt: float = 0.05) -> dict[tuple[str, str], int]:
    """For each stratum and rule, the step from which documents are rejected.

    labels has doc_id and quality (1 good, 0 bad). With a probability of at least 1 - doubt, all rules
    together reject at most a share of risk of the good documents of every stratum. Among the cutoffs that
    pass, a rule takes the one that tells bad from good best; without any, or without bad documents to
    catch, the stratum goes without that rule. Only counts by stratum, rule and step reach the driver.
    """
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), step(r).alias("step")) for r in RULES)))
    seen = measured.join(known, "doc_id").select("stratum", "quality", each.alias("x")).groupBy("stratum", "x.rule", "x.step").agg(F.sum("quality").alias("good"), F.count("*").alias("all"))
    held: dict[tuple[str, str], np.ndarray] = {}
    for row in seen.collect():
        at = held.setdefault((row["stratum"], row["rule"]), np.zeros((2, CUTOFFS + 1), np.int64))
        at[:, row["step"]] += row["good"], row["all"] - row["good"]
    tests, chosen = len(held) * CUTOFFS, {}
    for key, steps in held.items():
        total = steps.sum(1)
        good, bad = steps[:, ::-1].cumsum(1)[:, ::-1]  # rejected from each step on
        best = 0.0
        for cut in range(CUTOFFS, 0, -1):
            if not total[0] or good[cut] >= total[0] * risk / len(RULES) or chance_of_so_few(int(good[cut]), int(total[0]), risk / len(RULES)) > doubt / tests:
                break
            gain = bad[cut] / max(total[1], 1) - 10 * good[cut] / total[0]
            if gain > best:
                best, chosen[key] = gain, cut
    return chosen


def judge(measured: DataFrame, chosen: dict[tuple[str, str], int]) -> DataFrame:
    """Add base_failed (under 20 words, or over 30 % of them in repeats) and kept."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = F.lit(False)
    for rule in RULES:
        cuts = [F.lit(x) for (stratum, r), cut in chosen.items() if r == rule for x in (stratum, cut)]
        if cuts:
            rejected = rejected | F.coalesce(step(rule) >= F.create_map(*cuts)[F.col("stratum")], F.lit(False))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)
