"""Repetitions found on the grammar against a search through all periods."""

import hashlib
import random
import re

import numpy as np

from benchmarq.llm.queries import repetition_digest
from benchmarq.llm.repetitions import find_repetitions, repetitions
from benchmarq.llm.words import mix

SCHEMA = "doc_id long, text string, runs string, n_words int"


def searched(words, least=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at > start and at + period - start >= max(least, times * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(pick, size):
    words = []
    while len(words) < size:
        kind = pick.random()
        if kind < 0.4:
            words += [pick.randrange(4) for _ in range(pick.randrange(10))]
        elif kind < 0.8:
            words += [pick.randrange(5) for _ in range(pick.randrange(1, 12))] * pick.randrange(1, 9)
        else:
            words += words[: pick.randrange(40)]
    return words


def test_all_repetitions_are_found():
    pick = random.Random(1)
    for _ in range(400):
        words, least = made_up_words(pick, pick.choice([0, 30, 100, 200])), pick.choice([24, 6, 2])
        values = mix(np.array(words, np.uint64) + np.uint64(7))
        assert [tuple(r) for r in repetitions(values, least).tolist()] == searched(words, least)


def test_texts(spark):
    pick = random.Random(2)
    name = ["ka", "Ka", "é", "|", "lo"]
    texts = [pick.choice([" ", "\n", " \t"]).join(name[w] for w in made_up_words(pick, 150)) for _ in range(30)]
    texts += [None, "", " \n", "one", "one two " * 20_000, texts[0], " ".join(map(str, range(9_000))) + " end" * 24]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1), (None, "no number", "x", 1)]
    found = find_repetitions(spark.createDataFrame(rows, SCHEMA))
    got, short = found.collect(), {r.doc_id: r for r in repetition_digest(found).collect()}
    assert len(got) == len(rows) - 1
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        # every period of the longest text would take too long to search
        runs = [(0, 40_000, 2)] if len(words) == 40_000 else [(9_000, 24, 1)] if len(words) > 9_000 else searched(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digest = short[row.doc_id]
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{p}\n" for a, b, p in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
    assert find_repetitions(spark.createDataFrame([], SCHEMA)).count() == 0
