"""Each operator against a plain search over rows made here, among them odd ones: null and empty texts, repeated
rows, ties, and columns whose names the operators use themselves."""

import json
import os
import random
import re
import time
from collections import Counter

import pytest

from benchmarq.llm import contamination, jaccard, lines, packing, passages, quality, repeats, secrets, suffixes, tokencount, toolcalls
from benchmarq.llm.tables import staged

SCHEMA = "doc_id long, text string, spans string, size int, gram long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows():
    """Made-up words; documents 3 to 6 share a passage, 7 and 8 are a copy and a near copy of 0."""
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice("ka lo mi nu re so ti va".split()) + pick.choice("ba do fi gu".split()) * pick.randint(0, 2) for _ in range(n))
    first, shared = text(150), text(60)
    texts = [first, text(90), text(40), *(f"{text(12)}\n{shared}\n{text(9)}" for _ in range(4)), first, first.replace(" ", "  ", 3) + " end", None, "", " \n\t", "one two", "One TWO", "é" * 450, "ab" * 500]
    return [(i, t, "x", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array():
    import numpy as np

    pick = random.Random(1)
    for n in (0, 1, 2, 30, 300):
        text = np.array([pick.randrange(3) for _ in range(n)], int)
        order = suffixes.suffix_array(text, 3)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_repeated_bytes(documents):
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for crowd in (4000, 1):
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeated_bytes(documents, 400, crowd).collect()}
        for i, t in texts.items():
            gone = {k for s in range(len(t) - 399) if seen[t[s : s + 400]] > 1 for k in range(s, s + 400)}
            assert got[i] == bytes(c for k, c in enumerate(t) if k not in gone)


def test_repeated_passages(documents, empty):
    got, seen = {r.doc_id: r.text for r in passages.remove_repeated_passages(documents, 20).collect()}, set()
    for i, text, *_ in rows():
        words, gone = WORD.findall(text or ""), set()
        for s in range(len(words) - 19):
            gone |= set(range(s, s + 20)) if tuple(words[s : s + 20]) in seen else set()
            seen.add(tuple(words[s : s + 20]))
        assert got[i] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_near_duplicates(documents):
    sets = {}
    for i, text, *_ in rows():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents, 4, 85).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_quality_keeps_good_documents(spark, documents, empty):
    # made-up junk: words between bars
    junk = [(100 + i, " | ".join(f"w{i}x{k}" for k in range(60)), "", 0, 0) for i in range(300)]
    good = [(1000 + i, " ".join(f"w{i}y{k}" for k in range(60)), "", 0, 0) for i in range(3000)]
    all_rows = documents.unionAll(spark.createDataFrame(junk + good, SCHEMA))
    labels = spark.createDataFrame([(r[0], int(r[0] >= 1000)) for r in junk + good], "doc_id long, quality int")
    measured = quality.measure(all_rows, all_rows["spans"])
    verdict = {r.doc_id: r.kept for r in quality.judge(measured, quality.cutoffs(measured, labels)).collect()}
    assert not any(verdict[r[0]] for r in junk) and all(verdict[r[0]] for r in good)
    assert quality.cutoffs(quality.measure(empty, empty["spans"]), labels) == {}
    assert quality.chance_of_so_few(0, 100, 0.05) == pytest.approx(0.95**100)


def test_secrets(spark):
    # made-up credentials
    texts = ["é password = 'abc12345' token: short", "AKIA" + "A1" * 8, "0123456789abcdef" * 2 + " word", None, ""]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "random"] for r in found.collect()}
    assert got == {0: [("assign", 2, 22)], 1: [("access", 0, 20)], 2: [("hex", 0, 32)], 3: [], 4: []}


def test_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    texts = [line, f"short\n{line.upper()}!\nshort", f"{line}\nnew words stand in this line only", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(documents).collect()}
    assert got == {0: line, 1: "short", 2: "new words stand in this line only", 3: None, 4: ""}
    short = spark.createDataFrame([(0, "read more\n\n--\n)"), (1, "Read more\n\nread less\n--"), (2, "--\nread more\nend")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(short).collect()} == {0: "read more\n\n--\n)", 1: "\nread less", 2: "end"}
    table = spark.createDataFrame([(0, "12 34 56 78 90"), (1, "98 76 54 32 10"), (2, "12 34 56 78 91")], "doc_id long, text string")
    assert [r.doc_id for r in lines.repeated_lines(table).collect()] == [2]
    import numpy as np

    assert lines.edits(np.array([1, 2, 3, 4]), np.array([2, 3, 5, 4, 6])) == 3


def test_contamination(spark, documents):
    item = "which of these four rivers runs through the old town and then into the northern sea before winter"
    edited = item.replace("four ", "").replace("northern", "southern")
    more = spark.createDataFrame([(50, f"before it {item} after it", "", 0, 0), (51, f"x y z {edited} x", "", 0, 0)], SCHEMA)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "two words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.score, r.start, r.end) for r in contamination.find_test_items(documents.unionAll(more), benchmark).collect()}
    assert set(got) == {(50, 1), (51, 1)} and got[50, 1] == (1.0, 2, 20) and got[51, 1][0] > 0.7
    short = spark.createDataFrame([(1, "one"), (2, "One two."), (3, "two one"), (4, "page 12"), (5, "")], "item_id long, text string")
    pages = spark.createDataFrame([(60, "see page 13 or page 12, page 12"), (61, "")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.score, r.start, r.end) for r in contamination.find_test_items(documents.select("doc_id", "text").unionAll(pages), short).collect()}
    assert got == {(12, 1): (1.0, 0, 1), (13, 1): (1.0, 0, 1), (12, 2): (1.0, 0, 2), (13, 2): (1.0, 0, 2), (60, 4): (1.0, 4, 6)}
    assert contamination.find_test_items(documents, benchmark.limit(0)).count() == 0
    sums = spark.createDataFrame([(0, "add 12 34 56 and 78 now"), (1, "add 98 76 54 and 32 now"), (2, "add 12 34 56 and 79 now")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in contamination.find_test_items(sums, sums.where("doc_id = 0").withColumnRenamed("doc_id", "item_id")).collect()}
    assert got == {0: 1.0, 2: 11 / 14}
    words = "when did the old mill by the river stop grinding corn for all of the villages".split()
    edited = [f"not{w}" if i in (2, 5, 8) else w for i, w in enumerate(words)]
    changed = spark.createDataFrame([(0, " ".join(edited))], "doc_id long, text string")
    (found,) = contamination.find_test_items(changed, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert found.score == 23 / 32


def test_tokens(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows()}
    assert {r.doc_id: r.n_tokens for r in tokencount.count_tokens(documents, path).collect()} == want
    packed = packing.pack(documents, path, capacity=64, end_id=2).collect()
    assert Counter({i: n + 1 for i, n in want.items()}) == sum((Counter({r.doc_id: r.length}) for r in packed), Counter())
    end = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 64


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([6, 5, 4, 4, 1], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 9])


def test_tool_calls(spark):
    # made-up calls: b needs a; c and d need each other; e has no result and a wrong argument
    calls = [("v", "b", 1, "f", '{"x": 1, "a": "é"}', ["a"]), ("v", "a", 2, "f", '{"x":2}', None), ("v", "c", 3, "f", '{"x":1}', ["d"]), ("v", "d", 4, "f", '{"x":1}', ["c"]), ("v", "e", 5, "f", '{"x":"1"}', []), ("v", "g", 6, "f", "{", [])]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("v", i, 9, "ok") for i in "abcdg"], "conv_id string, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("f", json.dumps({"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}))], "name string, schema string")
    got = {r.call_id: r for r in toolcalls.link_calls(calls, results, schemas).collect()}
    assert [(i, got[i].level, got[i].problem and got[i].problem.split(":")[0]) for i in "abcdeg"] == [("a", 0, None), ("b", 1, None), ("c", None, "order"), ("d", None, "order"), ("e", 0, "arguments.x"), ("g", 0, "arguments")]
    assert got["b"].record == '{"arguments":{"a":"é","x":1},"id":"b","name":"f","result":"ok"}'


def test_edits():
    import numpy as np

    pick = random.Random(3)
    for _ in range(500):
        a, b = ([pick.randrange(3) for _ in range(pick.randrange(9))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert lines.edits(np.array(a, int), np.array(b, int)) == row[-1]
        for most in range(5):
            assert lines.edits(np.array(a, int), np.array(b, int), most) == min(row[-1], most + 1)


def test_edited_lines_share_a_block():
    import numpy as np
    import pyarrow as pa

    from benchmarq.llm.words import texts

    pick = random.Random(2)
    known = ["".join(pick.choices("abcdefghijklmnop", k=5)) for _ in range(5000)]  # made-up words, some far more common
    some = lambda n: pick.choices(known, [1 / k for k in range(1, 5001)], k=n)
    pairs = []
    for n in (15, 30, 60, 130) * 50:
        line = some(n)
        edited = list(line)
        for at in pick.sample(range(n), n // 10):
            edited[at] = some(1)[0]
        pairs += [" ".join(line), " ".join(edited)]
    (x,) = texts(pa.array(["\n".join(pairs)]))
    hashes, _, _, first = lines._lines(x)
    keys, bounds = lines.block_keys(hashes, first, 80)
    held = [set(k.tolist()) for k in np.split(keys, bounds[1:-1])]
    assert sum(bool(a & b) for a, b in zip(held[::2], held[1::2])) >= 0.9 * len(held) / 2


def test_all_edited_lines_are_compared():
    import numpy as np
    import pyarrow as pa

    from benchmarq.llm.words import texts

    pick = random.Random(4)
    known = ["".join(pick.choices("abcdefghijklmnop", k=3)) for _ in range(300)]  # made-up words
    pairs = []
    for n in (5, 6, 7, 8, 9, 10, 12, 15, 20, 40) * 100:
        line = pick.choices(known, k=n)
        edited = list(line)
        for _ in range(n // 5):  # as many as 80 % allow: replaced or removed
            at = pick.randrange(len(edited))
            edited[at : at + 1] = pick.choices(known, k=pick.randrange(2))
        pairs += [" ".join(line), " ".join(edited)]
    (x,) = texts(pa.array(["\n".join(pairs)]))
    hashes, _, _, first = lines._lines(x)
    for counts in (None, np.arange(1 << lines.BUCKET_BITS) % 1000):
        keys, bounds = lines.block_keys(hashes, first, 80, counts)
        held = [set(k.tolist()) for k in np.split(keys, bounds[1:-1])]
        assert all(a & b for a, b in zip(held[::2], held[1::2]))


def test_nearly_equal_lines_match_brute_force(spark):
    import numpy as np

    pick = random.Random(6)
    known = ["".join(pick.choices("abcdefghijklmnop", k=3)) for _ in range(60)]  # made-up words
    made = []
    for n in (5, 6, 8, 10, 15, 25) * 12:
        made.append(pick.choices(known, k=n))
        edited = list(made[-1])
        for at in pick.sample(range(n), n // 5):
            edited[at] = pick.choice(known)
        made.append(edited)
    pick.shuffle(made)
    code, group = {w: i for i, w in enumerate(known)}, list(range(len(made)))
    for j, b in enumerate(made):
        for i, a in enumerate(made[:j]):
            if 5 * lines.edits(np.array([code[w] for w in a]), np.array([code[w] for w in b])) <= max(len(a), len(b)):
                group = [group[i] if g == group[j] else g for g in group]
    wanted = {i for i, g in enumerate(group) if i != group.index(g)}
    documents = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(made)], "doc_id long, text string")
    assert {r.doc_id for r in lines.repeated_lines(documents).collect()} == wanted and len(wanted) >= 72


def test_words_of_all_documents_are_counted(documents):
    assert lines._word_counts(documents.select("doc_id", "text")).sum() == sum(len(WORD.findall(text or "")) for _, text, *_ in rows())


def test_near_lines_are_found_whichever_word_differs(spark):
    """The changed words flip every bit of the signatures, the sign bits too."""
    made = []
    for i in range(600):
        line = [f"w{i}x{k}" for k in range(10)]  # made-up words
        made += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[:5], f"y{i}", *line[6:]]))]
    documents = spark.createDataFrame(made, "doc_id long, text string")
    assert sorted(r.doc_id for r in lines.repeated_lines(documents).collect()) == list(range(1, 1200, 2))


def test_many_near_copies_of_a_line(spark):
    """More lines of one kind than a block screens or compares at once, and a line that only shares a few words."""
    pick = random.Random(8)
    line = [f"w{k}" for k in range(60)]  # made-up words
    rows = []
    for i in range(3000):
        edited = list(line)
        edited[pick.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(edited)))
    rows.append((5000, " ".join(line[:30] + [f"y{k}" for k in range(30)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in lines.repeated_lines(documents).collect()) == list(range(1, 3000))


def test_odd_arguments_concern_their_call_alone(spark):
    # made-up calls
    odd = {"a": "1e999", "b": "[" * 100_000 + "]" * 100_000, "c": "NaN", "d": "2.50"}
    calls = spark.createDataFrame([("v", i, 1, "f", text, None) for i, text in odd.items()], "conv_id string, call_id string, turn int, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([("v", i, 9, "ok") for i in odd], "conv_id string, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("f", '{"type": "number"}')], "name string, schema string")
    got = {r.call_id: r for r in toolcalls.link_calls(calls, results, schemas).collect()}
    assert {i: r.problem for i, r in got.items()} == {"a": "arguments: not JSON", "b": "arguments: nested too deeply", "c": "arguments: not JSON", "d": None}
    assert json.loads(got["b"].record)["arguments"] == odd["b"] and got["d"].record == '{"arguments":2.5,"id":"d","name":"f","result":"ok"}'


def test_levels_of_long_chains(spark):
    chain = [("c", f"k{i}", [f"k{i - 1}"] if i else []) for i in range(1000)]
    # made-up calls: two that wait for both ends of a fork, a circle, an unknown need and a repeated one
    odd = [("d", "a", None), ("d", "b", ["a", "a"]), ("d", "c", ["a", "b"]), ("d", "x", ["y"]), ("d", "y", ["x"]), ("d", "z", ["gone"]), ("d", "n", [None])]
    calls = spark.createDataFrame(chain + odd, "conv_id string, call_id string, needs array<string>")
    expected = {("c", f"k{i}"): i for i in range(1000)} | {("d", "a"): 0, ("d", "b"): 1, ("d", "c"): 2}
    assert {(r.conv_id, r.call_id): r.level for r in toolcalls.levels(calls).collect()} == expected
    few = calls.where("conv_id = 'd'")
    assert sorted(toolcalls.levels(few, most=3).collect()) == sorted(toolcalls.levels(few).collect())
    assert toolcalls.levels(calls.limit(0)).count() == 0


def test_equally_long_pieces_keep_their_sequences(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, "one two three" if i % 2 else "four five six", i) for i in range(40)]
    place = lambda held, parts: {(r.doc_id, r.sequence_id, r.offset) for r in packing.pack(spark.createDataFrame(held, "doc_id long, text string, length int").repartition(parts), vocabulary, 16).collect()}
    assert place(rows, 1) == place(rows[::-1], 5)
    assert place([], 1) == set()


def test_staged_tables_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = lambda: set(re.findall(r"shuffle_\d+", blocks.getAllBlocks().mkString(" ")))
    before = held()
    table = staged(spark.range(1000).repartition(3, "id"))
    for _ in range(50):  # files go in the background
        if held() <= before:
            break
        time.sleep(0.1)
    assert held() <= before and table.count() == 1000
