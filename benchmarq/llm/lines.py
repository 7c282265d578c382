"""Lines that repeat across documents, exactly or nearly.

Lines are compared without case and trailing punctuation. Two lines within the allowed edits always
have a pair of neighbouring words in common among the rarest pairs of each: an edit changes two pairs at most, and
every line is filed under one pair more than its edits can change. Lines that share such a pair are compared by
signatures, in which an edit changes two bits at most, and those that are near by the edits that turn one into the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmarq.llm.passages import by_document
from benchmarq.llm.tables import block_pairs, by_key, components, only, staged
from benchmarq.llm.words import LOWER_VALUE, RollingHash, Texts, texts, windows_inside, words

BUCKET_BITS = 18
BLOCK_WORDS = 1 << 16
BUCKET_ENTRIES = 1 << 17
FLUSHED = 1 << 20
SCREENED = 512
PASSES = 4
#: A block and a line that has it: the block's last 32 bits, 40 bits of the line's hash and its length in steps.
ENTRY = np.dtype([("key", "u4"), ("node", "u4"), ("high", "u1"), ("length", "u1")])
VALUES = LOWER_VALUE.copy()
VALUES[np.frombuffer(b"""!"'()*,-.:;?[]_`""", np.uint8)] = 0


def _lines(x: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and for each line with a word: its text, its number there and its first word.

    Lines end at line feeds; lines without a word count in the numbers."""
    found = words(x, VALUES)
    bare = np.flatnonzero(found.hashes == 0)  # nothing but punctuation, which then is the word
    if len(bare):
        sizes = found.ends[bare] - found.starts[bare]
        end = np.cumsum(sizes)
        held = x.data[np.repeat(found.starts[bare] - end + sizes, sizes) + np.arange(end[-1])]
        found.hashes[bare] = RollingHash(LOWER_VALUE[held]).of(end - sizes, end)
    breaks = np.r_[0, np.cumsum(x.data == 10)]
    owner = found.owner()
    line = breaks[found.starts] - breaks[x.bounds[owner]]
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]) if len(line) else np.zeros(0, np.int64)
    return found.hashes, owner[first], line[first], first


def _word_counts(documents: DataFrame) -> np.ndarray:
    """How often words stand in the documents, by the first bits of their hashes.

    The counts only order the words: others give the same results, but more lines to compare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for x in texts(batch.column(1)):
                counts += np.bincount((_lines(x)[0] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        bucket = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket.astype(np.int32), "n": counts[bucket]})

    found = documents.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def block_keys(hashes: np.ndarray, first: np.ndarray, percent: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rarest pairs of neighbouring words of each line, one more than its edits can change, and the bounds of each
    line's. Below 67 % lines can differ in all pairs; single words take their place."""
    gram = 2 if percent >= 67 else 1
    bounds = np.r_[first, len(hashes)]
    starts = windows_inside(bounds, gram)
    owner = np.repeat(np.arange(len(first)), np.maximum(np.diff(bounds) - gram + 1, 0))
    grams = RollingHash(hashes).windows(gram)[starts]
    often = np.zeros(len(starts))
    if counts is not None:
        known = np.log2(counts + 1.0)[hashes >> np.uint64(64 - BUCKET_BITS)]
        often = known[starts] + known[starts + gram - 1]
    by = np.lexsort((grams, often, owner))
    rank = np.arange(len(by)) - np.searchsorted(owner, owner)
    held = by[rank <= gram * (100 - percent) * np.diff(bounds)[owner] // 100]
    owner, grams = owner[held], grams[held]
    new = np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][: len(held)]  # equal ones stand together
    return grams[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(first)))]


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """128 bits for each line, of which every word flips one. So an edit changes two bits at most."""
    at = hashes >> np.uint64(57)
    bits = np.uint64(1) << (at & np.uint64(63))
    halves = [np.bitwise_xor.reduceat(np.where(at >> np.uint64(6) == half, bits, np.uint64(0)), first) for half in (0, 1)]
    return np.stack(halves, 1)


def _all_lines(documents: DataFrame) -> DataFrame:
    """Every line with a word: doc_id, line, size (its words), node (a hash of the line), a and b (its signature)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for x in texts(batch.column(1)):
                hashes, owner, line, first = _lines(x)
                if not len(first):
                    continue
                ends = np.r_[first[1:], len(hashes)]
                marks = signatures(hashes, first).view(np.int64)
                yield pa.record_batch({"doc_id": ids[x.first + owner], "line": line.astype(np.int32), "size": (ends - first).astype(np.int32), "node": RollingHash(hashes).of(first, ends).view(np.int64), "a": marks[:, 0].copy(), "b": marks[:, 1].copy()})

    return staged(documents.mapInArrow(find, "doc_id long, line int, size int, node long, a long, b long"))


def _lengths(sizes: np.ndarray) -> np.ndarray:
    """Sizes in steps of 3 %, in one byte."""
    return np.minimum(np.log(sizes) / np.log(1.03), 255).astype(np.uint8)


def partnered(rows: np.ndarray, apart: int) -> np.ndarray:
    """Which of the ENTRY rows, sorted by key, length and node, share their key with another line of similar length."""
    length = rows["length"].astype(np.int64)
    near = (rows["key"][1:] == rows["key"][:-1]) & (length[1:] - length[:-1] <= apart)
    return np.r_[near, False] | np.r_[False, near]


def _sorted(rows: np.ndarray) -> np.ndarray:
    """Different rows in order."""
    rows = rows[np.lexsort((rows["node"], rows["high"], rows["length"], rows["key"]))]
    return rows[np.r_[True, rows[1:] != rows[:-1]]] if len(rows) else rows


def _met(documents: DataFrame, words_held: int, least: int, percent: int) -> DataFrame:
    """Lines that share a block with others of similar length: block_key, short (the first 40 bits of node).

    Blocks and lines are packed in ten bytes each and dealt into buckets of about BUCKET_ENTRIES. Within a bucket, one
    line for each block and length is enough to recognise those that come later, so common blocks need no more memory."""
    counts = documents.sparkSession.sparkContext.broadcast(_word_counts(documents))
    bits = min(30, max(4, (words_held // BUCKET_ENTRIES).bit_length()))
    apart = int(np.log(100 / percent) / np.log(1.03)) + 1

    def dealt(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        buckets, rows = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(buckets, kind="stable")
        found, at = np.unique(buckets[order], return_index=True)
        parts = [_sorted(part).tobytes() for part in np.split(rows[order], at[1:])]
        return pa.record_batch({"bucket": found.astype(np.int32), "entries": pa.array(parts, pa.binary())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for x in texts(batch.column(1)):
                hashes, _, _, first = _lines(x)
                if not len(first):
                    continue
                ends = np.r_[first[1:], len(hashes)]
                keys, bounds = block_keys(hashes, first, percent, counts.value)
                of = np.repeat(np.arange(len(first)), np.diff(bounds))
                long = (ends - first >= least)[of]
                keys, of = keys[long], of[long]
                node = (RollingHash(hashes).of(first, ends) >> np.uint64(24))[of]
                rows = np.zeros(len(keys), ENTRY)
                rows["key"], rows["node"], rows["high"], rows["length"] = keys, node, node >> np.uint64(32), _lengths(ends - first)[of]
                if len(rows):
                    held.append(((keys >> np.uint64(64 - bits)).astype(np.int64), rows))
                if sum(len(r) for _, r in held) >= FLUSHED:
                    yield dealt(held)
                    held = []
        if held:
            yield dealt(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known, fresh = -1, np.zeros(0, ENTRY), []

        def ready() -> pa.RecordBatch:
            nonlocal known, fresh
            rows = _sorted(np.concatenate([known, *fresh]))
            found = rows[partnered(rows, apart)]
            known, fresh = rows[np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["length"][1:] != rows["length"][:-1])][: len(rows)]], []
            keys = np.int64(last) << 32 | found["key"].astype(np.int64)
            return pa.record_batch({"block_key": keys, "short": found["high"].astype(np.int64) << 32 | found["node"].astype(np.int64)})

        for batch in batches:
            for bucket, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                if bucket != last or sum(map(len, fresh)) > FLUSHED:
                    if fresh:
                        yield ready()
                    if bucket != last:
                        last, known = bucket, known[:0]
                fresh.append(np.frombuffer(entries.as_buffer(), ENTRY))
        if fresh:
            yield ready()

    packed = documents.mapInArrow(find, "bucket int, entries binary").repartition("bucket").sortWithinPartitions("bucket")
    return staged(packed.mapInArrow(meet, "block_key long, short long").distinct())


def _near(met: DataFrame, each: DataFrame, percent: int) -> DataFrame:
    """The lines of each block whose signature is near that of another one in it: block_key, node.

    In blocks of more than SCREENED lines all stay, so that a task never holds more of a block."""

    def screen(rows: pa.Table) -> pa.RecordBatch:
        key, size = (rows.column(k).to_numpy() for k in ("block_key", "size"))
        a, b = (rows.column(k).to_numpy().view(np.uint64) for k in ("a", "b"))  # of negative numbers bitwise_count takes the absolute value
        stays, apart = np.zeros(len(key), bool), 0
        here = np.arange(len(key))
        while len(here):
            apart += 1
            here = here[here + apart < len(key)]
            here = here[key[here] == key[here + apart]]
            if apart > SCREENED:
                stays[here], stays[here + apart] = True, True
                break
            there = here + apart
            differ = np.bitwise_count(a[here] ^ a[there]).astype(np.int64) + np.bitwise_count(b[here] ^ b[there])
            near = differ <= 2 * ((100 - percent) * np.maximum(size[here], size[there]) // 100)
            stays[here[near]], stays[there[near]] = True, True
        return pa.record_batch({"block_key": key[stays], "node": rows.column("node").to_numpy()[stays]})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        passed = None  # a block that is too long to hold
        unseen = lambda rows: pa.record_batch({k: rows.column(k).to_numpy() for k in ("block_key", "node")})
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held)
            key = rows.column("block_key").to_numpy()
            if not len(key):
                continue
            begun = 0 if passed is None else int(np.searchsorted(key, passed, "right"))
            last = max(begun, int(np.searchsorted(key, key[-1])))  # the last block may go on
            if begun:
                yield unseen(rows.slice(0, begun))
            if last > begun:
                yield screen(rows.slice(begun, last - begun))
            rest, passed = rows.slice(last), key[-1] if begun == len(key) else None
            if len(rest) > 2 * SCREENED:
                yield unseen(rest)
                rest, passed = rest.slice(0, 0), key[-1]
            held = rest.combine_chunks().to_batches()
        if held:
            yield screen(pa.Table.from_batches(held))

    lines = each.select(F.shiftrightunsigned("node", 24).alias("short"), "node", "size", "a", "b")
    rows = met.join(lines, "short").select("block_key", "node", "size", "a", "b")
    return rows.repartition("block_key").sortWithinPartitions("block_key").mapInArrow(find, "block_key long, node long")


def edits(a: np.ndarray, b: np.ndarray, most: int = 1 << 30) -> int:
    """Words to insert, delete or replace to turn a into b; most + 1 if it takes more than that.

    Follows, edit by edit, how far a can be matched with b for each shift between the two."""
    goal, differ = len(b) - len(a), {}

    def match(at: int, shift: int) -> int:
        if shift not in differ:
            start, end = max(0, -shift), min(len(a), len(b) - shift)
            differ[shift] = [*(np.flatnonzero(a[start:end] != b[start + shift : end + shift]) + start).tolist(), end]
        places = differ[shift]
        return places[bisect_left(places, min(at, places[-1]))]

    if abs(goal) > most:
        return most + 1
    done, far = 0, {0: match(0, 0)}
    while far.get(goal, -1) < len(a):
        done += 1
        if done > most:
            break
        left = most - done
        shifts = range(max(-len(a), -done, goal - left), min(len(b), done, goal + left) + 1)
        far = {k: match(max(far.get(k, -1) + 1, far.get(k - 1, -1), far.get(k + 1, -1) + 1, -k), k) for k in shifts}
    return done


def _similar(lines: pa.ListArray, percent: int, split: int, part: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
    """Links between the lines before split and those from it on (split 0: between all), enough of them to
    connect all that are connected. Both parts are sorted by size. Lines with the same part are connected already, and
    those with the same home were compared before; edits are counted only between other lines of similar size where
    enough words occur in both."""
    bounds, values = lines.offsets.to_numpy().astype(np.int64), lines.values.to_numpy()
    codes, sizes = np.unique(values[bounds[0] : bounds[-1]], return_inverse=True)[1], np.diff(bounds)
    bounds = bounds - bounds[0]
    part, here, found = part.copy(), np.zeros(len(codes) + 1, bool), []
    for i in range(split or len(sizes)):
        if (part == part[0]).all():
            break
        low = max(split, i + 1)
        low, high = low + np.searchsorted(100 * sizes[low:], percent * sizes[i]), low + np.searchsorted(percent * sizes[low:], 100 * sizes[i], "right")
        asked = np.flatnonzero((part[low:high] != part[i]) & (home[low:high] != home[i])) + low
        if not len(asked):
            continue
        low, high, own = asked[0], asked[-1] + 1, codes[bounds[i] : bounds[i + 1]]
        here[own] = True
        common = np.minimum(np.add.reduceat(here[codes[bounds[low] : bounds[high]]], bounds[low:high] - bounds[low], dtype=np.int64), sizes[i])
        here[own] = False
        longest = np.maximum(sizes[i], sizes[asked])
        for j in asked[100 * (longest - common[asked - low]) <= (100 - percent) * longest].tolist():
            most = (100 - percent) * int(max(sizes[i], sizes[j])) // 100
            if part[i] != part[j] and edits(own, codes[bounds[j] : bounds[j + 1]], most) <= most:
                part[part == part[j]] = part[i]
                found.append((i, j))
    return found


def _words(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The words of some lines, as 32 bits of their hashes: node, words. chosen: doc_id, line, node."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            at, parts = spans.offsets.to_numpy(), spans.values
            wanted, node = (parts.field(k).to_numpy() for k in range(2))
            for x in texts(batch.column(1)):
                hashes, owner, line, first = _lines(x)
                ends = np.r_[first[1:], len(hashes)]
                low, high = at[x.first], at[x.first + len(x)]
                asked = np.repeat(np.arange(len(x)), np.diff(at[x.first : x.first + len(x) + 1]))
                row = np.searchsorted(owner << 32 | line, asked << 32 | wanted[low:high])
                sizes = ends[row] - first[row]
                end = np.r_[0, np.cumsum(sizes)]
                held = hashes[np.repeat(first[row] - end[:-1], sizes) + np.arange(end[-1])]
                yield pa.record_batch({"node": node[low:high], "words": pa.ListArray.from_arrays(end.astype(np.int32), held.astype(np.uint32).view(np.int32))})

    held = documents.join(by_document(chosen, "line", "node"), "doc_id").select("doc_id", "text", "spans")
    return staged(held.mapInArrow(cut, "node long, words array<int>"))


def _links(candidates: DataFrame, words_of: DataFrame, percent: int) -> DataFrame:
    """Links a, b between lines that share a block and enough words in order.

    candidates: block_key, node, size, and part and home as in _similar. Every block of a line takes a copy of its words,
    so the blocks are compared in PASSES, and only those of one pass fill the disks at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_key(batches, "block_key", "x", "y"):
            group = group.take(np.lexsort((pc.list_value_length(group.column("words")).to_numpy(), group.column("block").to_numpy())))
            block, node = group.column("block").to_numpy(), group.column("node").to_numpy()
            split = int(np.searchsorted(block, block[0], "right")) % len(block)
            if not split and group.column("x")[0].as_py() != group.column("y")[0].as_py():
                continue  # one of the blocks is empty
            part, home = (group.column(k).to_numpy() for k in ("part", "home"))
            found = _similar(group.column("words").combine_chunks(), percent, split, part, home)
            if found:
                yield pa.record_batch({"a": node[[i for i, _ in found]], "b": node[[j for _, j in found]]})

    found = []
    for turn in range(PASSES):
        now = candidates.where(F.pmod(F.xxhash64("block_key"), F.lit(PASSES)) == turn)
        dealt = block_pairs(now, "block_key", BLOCK_WORDS).join(words_of, "node")
        rows = dealt.select("block_key", "x", "y", "block", "node", "part", "home", "words").repartition("block_key", "x", "y")
        found.append(staged(rows.sortWithinPartitions("block_key", "x", "y", "block").mapInArrow(compare, "a long, b long")))
    return reduce(DataFrame.unionAll, found)


def _groups(documents: DataFrame, each: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Connected lines: node, component.

    Near copies share many blocks. First each line is compared in its largest one, its home; of the others only those
    are left that hold lines neither connected nor compared yet."""
    sizes = near.groupBy("block_key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    # blocks that the same lines share are one
    sizes = sizes.groupBy("n", "nodes").agg(F.min("block_key").alias("block_key")).where("n > 1")
    rows = staged(near.join(sizes.select("block_key", "n"), "block_key").join(each.select("node", "size"), "node"))
    words_of = _words(documents, each.join(rows.select("node").distinct(), "node").select("first.doc_id", "first.line", "node"))
    home = rows.groupBy("node").agg(F.max(F.struct("n", "block_key"))["block_key"].alias("home"))
    rows = staged(rows.join(home, "node").select("block_key", "node", "size", "home"))
    first = rows.join(rows.select(F.col("home").alias("block_key")).distinct(), "block_key")
    links = _links(first.select("block_key", "node", "size", *(F.col("node").alias(c) for c in ("part", "home"))), words_of, percent)
    groups = components(links)
    known = staged(rows.join(groups, "node", "left").select("block_key", "node", "size", F.coalesce("component", "node").alias("part"), "home"))
    differ = lambda c: F.min(c) != F.max(c)
    apart = known.groupBy("block_key").agg((differ("part") & differ("home")).alias("apart")).where("apart").select("block_key")
    more = _links(known.join(apart, "block_key"), words_of, percent)
    return groups if more.isEmpty() else components(links.unionAll(more))


def repeated_lines(documents: DataFrame, least: int = 5, percent: int = 80) -> DataFrame:
    """Lines that another one stands for: doc_id, line (its number, from 0), in no order.

    Lines link when it takes edits in at most 100 - percent % of the longer one's words to make them equal. Of each
    connected group the line with the smallest doc_id and number stays; all others are returned. Lines of fewer than
    least words link only when all their words are equal. Null texts and lines without a word are never returned. Other columns are ignored.
    """
    documents = only(documents)
    lines = _all_lines(documents)
    first = F.min(F.struct("doc_id", "line")).alias("first")
    each = staged(lines.groupBy("node").agg(first, F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("size", "a", "b"))))
    met = _met(documents, each.agg(F.sum("size")).first()[0] or 0, least, percent)
    groups = _groups(documents, each, staged(_near(met, each, percent)), percent)
    known = each.select("node", "first", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    stays = known.groupBy("component").agg(F.min("first").alias("stays"), F.sum("copies").alias("copies")).where("copies > 1")
    held = known.join(stays.drop("copies"), "component").select("node", "stays")
    return lines.join(held, "node").where(F.struct("doc_id", "line") != F.col("stays")).select("doc_id", "line")


def remove_repeated_lines(documents: DataFrame, least: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their repeated lines, with all their columns and removed_lines, how many went.

    See repeated_lines. A null text stays null."""
    gone = repeated_lines(documents, least, percent).groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_set("line").alias("gone"))
    held = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("at")).join(gone, F.col("at") == F.col("gone_from"), "left")
    stay = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(stay, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return held.select(*columns, F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("removed_lines"))
