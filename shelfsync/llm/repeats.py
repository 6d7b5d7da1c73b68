"""Find and remove long passages that occur more than once in a corpus, byte by byte.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in any text.

Sorting the suffixes of a whole corpus would move every byte many times. So each string of that length
is represented by one anchor inside it: the place where the hash of the next ``GRAM`` bytes is lowest. Equal
strings have equal anchors, and neighbouring strings mostly share theirs, which leaves about one anchor
in seventy bytes. Only anchors whose gram occurs again can lie in repeated strings, and only they carry
text on: enough to both sides to hold every string that they stand for.

Anchors with one gram are sorted twice, by the suffix that starts at them and by the text before them
read backwards. The merge sort compares two suffixes by prefix hashes: a binary search finds how far they
agree, and the next byte decides. The lengths that neighbours share then tell which strings are equal.
Shared lengths are checked against the bytes themselves, so a hash collision can't change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import KEY, read_corpus, release_memory, with_text_key, without
from shelfsync.llm.lattice import BASE, range_hashes
from shelfsync.sources.checkpoints import write_shared_table

LENGTH = 200
#: Anchors that one sorting task takes on. Grams that occur more often are divided by more of the text around them.
BUCKET = 20_000
#: Results up to about this size are broadcast to the documents; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20
PORTION = 750_000
SPAN = "start int, end int"


def gram_size(length: int) -> int:
    return max(1, length * 3 // 10)


def byte_portions(texts: pa.Array, size: int = PORTION) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of an Arrow column of texts without copying them: first row, joined bytes and sizes, about ``size`` bytes at a time."""
    whole = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int64)[whole.offset:whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    data, row = np.frombuffer(data or b"", np.uint8), 0
    while row < len(whole):
        last = min(max(row + 1, int(np.searchsorted(ends, ends[row] + size))), len(whole))
        yield row, data[ends[row]:ends[last]], np.diff(ends[row:last + 1])
        row = last


def find_anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, byte place and gram hash of every anchor in the texts of these ``sizes`` that ``data`` joins."""
    gram = gram_size(length)
    window = length - gram + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(data) - gram + 1)
    hashes = range_hashes(data, starts, starts + gram)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.full(-(-len(starts) // window) * window, np.iinfo(np.uint64).max)
    low[:len(starts)] = hashes >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)  # the first of equal hashes
    blocks = low.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    strings = len(data) - length + 1
    lowest = np.minimum(ahead[:strings], behind[window - 1:window - 1 + strings])
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)[:strings]
    lowest = lowest[np.arange(strings) + length <= ends[text]]  # strings that end in their own text
    place = np.unique(lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])] & np.uint64(0xFFFFFFFF)).astype(np.int64) \
        if len(lowest) else np.zeros(0, np.int64)
    text = np.searchsorted(ends, place, side="right")
    return text, place - (ends - sizes)[text], hashes[place].view(np.int64)


class Suffixes:
    """Byte strings of limited length, in rows padded with zeros, that can be compared by prefix hashes."""

    def __init__(self, strings: list[bytes], width: int):
        self.size = np.array([len(s) for s in strings], dtype=np.int64)
        self.bytes = np.frombuffer(b"".join([s.ljust(width + 1, b"\0") for s in strings]), np.uint8).reshape(-1, width + 1)
        powers = np.cumprod(np.full(width, BASE))
        self.prefix = np.zeros((len(strings), width + 1), dtype=np.uint64)
        np.cumsum((self.bytes[:, :width].astype(np.uint64) + np.uint64(1)) * powers, axis=1, out=self.prefix[:, 1:])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes the strings of each pair have in common, by binary search."""
        low, high = np.zeros(len(a), dtype=np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.prefix[a, middle] == self.prefix[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether string a sorts before b; where one ends, it comes first, and equal ones keep their order."""
        at = self.shared(a, b)
        ends_a, ends_b = at == self.size[a], at == self.size[b]
        return np.where(ends_a | ends_b, np.where(ends_a & ends_b, a < b, ends_a), self.bytes[a, at] < self.bytes[b, at])

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted rows within each of the ``group`` values, which must ascend, and what each shares with the one before, or -1."""
        n = len(group)
        order, first = np.arange(n), np.searchsorted(group, group)
        last = np.searchsorted(group, group, side="right")
        place, run = np.arange(n) - first, 1
        while run < (last - first).max(initial=0):
            start = first + place // run * run               # each row's own run and the one to merge it with
            other = np.where(place // run % 2 == 0, start + run, start - run)
            low, high = np.minimum(other, last), np.minimum(other + run, last)
            begin = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:  # how many rows of the other run come first
                middle = (low[open_] + high[open_]) // 2
                ahead = self.before(order[middle], order[open_])
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            merged = np.minimum(start, np.where(begin < last, other, start)) + (np.arange(n) - start) + (low - begin)
            order[merged] = order.copy()
            run *= 2
        shared = np.full(n, -1)
        inner = np.flatnonzero(place > 0)
        a, b = order[inner - 1], order[inner]
        shared[inner] = self.shared(a, b)
        differ = self.bytes[a] != self.bytes[b]
        true = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), self.bytes.shape[1]), np.minimum(self.size[a], self.size[b]))
        if (true != shared[inner]).any():  # a collision: sort by the bytes themselves
            return self._sort_plainly(group, place)
        return order, shared

    def _sort_plainly(self, group: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        strings = [row[:size].tobytes() for row, size in zip(self.bytes, self.size)]
        order = np.array(sorted(range(len(strings)), key=lambda i: (group[i], strings[i])), dtype=np.int64)
        agree = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return order, np.array([agree(strings[order[i - 1]], strings[order[i]]) if place[i] else -1 for i in range(len(order))])


def repeated_strings(gram: np.ndarray, left: list[bytes], right: list[bytes], copies: np.ndarray, length: int,
                     low: np.ndarray | int = 0, high: np.ndarray | int | None = None) -> tuple[np.ndarray, ...]:
    """Runs of repeated strings around anchors, as (row, first start, last start), with starts relative to the anchor.

    ``gram`` must ascend. ``right`` starts at the anchor, ``left`` ends before it; ``copies`` counts equal texts.
    Only strings that start ``low`` to ``high`` bytes before a row's anchor count.
    """
    reach = length - gram_size(length)
    after, before = Suffixes(right, length), Suffixes([s[::-1] for s in left], reach)
    n, high = len(gram), reach if high is None else high
    sorted_ = [s.sort(gram) for s in (after, before)]

    def classes(side: int, depth: int) -> np.ndarray:
        """Numbers that are equal where rows of one gram share ``depth`` bytes on a side."""
        order, shared = sorted_[side]
        out = np.empty(n, dtype=np.int64)
        out[order] = np.cumsum(shared < depth)
        return out

    repeated = np.zeros((n, reach + 3), dtype=bool)  # column s + 1 is the string that starts reach - s bytes before the anchor
    for back in range(reach + 1):
        fits = np.flatnonzero((before.size >= back) & (after.size >= length - back) & (low <= back) & (back <= high))
        both = classes(0, length - back)[fits] * (n + 1) + classes(1, back)[fits]
        ranked = np.argsort(both)
        same = np.flatnonzero(both[ranked][1:] == both[ranked][:-1])
        again = copies[fits] > 1
        again[ranked[same]] = again[ranked[same + 1]] = True
        repeated[fits[again], reach - back + 1] = True
    row, first = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
    _, last = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])
    return row, first - reach, last - 1 - reach


def find_repeats(docs: DataFrame, length: int = LENGTH, bucket: int = BUCKET) -> DataFrame:
    """Byte ranges of repeated strings: the text's key and ``spans``, for each distinct text that has any. Ranges may overlap."""
    keyed = with_text_key(docs.select("text"))
    reach = length - gram_size(length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = {k: rows[k].to_numpy() for k in KEY}
            for at, data, sizes in byte_portions(rows["text"]):
                text, place, gram = find_anchors(data, sizes, length)
                yield pa.RecordBatch.from_pydict({**{k: v[at + text] for k, v in keys.items()}, "place": place.astype(np.int32), "gram": gram})
            release_memory()

    key = ", ".join(f"{k} long" for k in KEY)
    found = keyed.mapInArrow(anchors, f"{key}, place int, gram long")
    # As a written table, its size is known, and a join that shuffles can split grams that very many rows share.
    again = write_shared_table(found.groupBy("gram").count().filter("count > 1").select("gram", (F.col("count") > bucket).alias("crowded")), "grams")
    places = lambda crowded: F.collect_set(F.when(F.col("crowded") == crowded, F.col("place")))
    # Copies of a text have the same anchors, so each place comes once for every copy.
    marks = (found.join(small_side(again, 32 * again.count()), "gram").groupBy(*KEY)
             .agg(places(False).alias("calm"), places(True).alias("crowded"), F.count("*").alias("rows"))
             .withColumn("copied", F.col("rows") > F.size("calm") + F.size("crowded")).drop("rows").checkpoint())
    total = marks.agg(F.count("*").alias("texts"), F.sum(F.size("calm")).alias("calm"), F.sum(F.size("crowded")).alias("crowded")).first()
    marks = small_side(marks, 40 * total["texts"] + 4 * ((total["calm"] or 0) + (total["crowded"] or 0)))

    def surroundings(places: str) -> DataFrame:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for start in range(0, len(rows), 1000):
                    part, left, right = rows.slice(start, 1000).to_pandas(), [], []
                    for text, at in zip(part["text"], part[places]):
                        data = text.encode()
                        left += [data[max(0, p - reach):p] for p in at.tolist()]
                        right += [data[p:p + length] for p in at.tolist()]
                    row = np.repeat(np.arange(len(part)), part[places].str.len())
                    yield pa.RecordBatch.from_pydict({**{k: part[k].to_numpy()[row] for k in KEY}, "place": np.concatenate(part[places].to_list()),
                                                      "left": pa.array(left, pa.binary()), "right": pa.array(right, pa.binary())})
                release_memory()

        rows = keyed.join(marks.filter(F.size(places) > 0).select(*KEY, places, "copied"), KEY)
        single, copied = [rows.filter(which).mapInArrow(cut, f"{key}, place int, left binary, right binary") for which in ("NOT copied", "copied")]
        # Copies of a text become one row; the other texts need no shuffle for that.
        return single.withColumn("count", F.lit(1).cast("long")).unionByName(copied.groupBy(*KEY, "place", "left", "right").count())

    buckets = max(1, -(-(total["calm"] or 0) // bucket))

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        # Equal surroundings are sorted once, and repeat each other.
        which, _ = pd.factorize(np.array([b"%d|%b%b" % (len(a), a, b) for a, b in zip(rows["left"], rows["right"])], dtype=object))
        one = rows.assign(which=which, count=np.bincount(which, rows["count"])[which]).drop_duplicates("which").sort_values("gram", kind="stable")
        found, first, last = repeated_strings(one["gram"].to_numpy(), one["left"].tolist(), one["right"].tolist(), one["count"].to_numpy(), length)
        runs = pd.DataFrame({"which": one["which"].to_numpy()[found], "first": first, "last": last})
        both = pd.DataFrame({"which": which, "row": np.arange(len(rows))}).merge(runs, on="which")
        row, first, last = [both[c].to_numpy() for c in ("row", "first", "last")]
        place = rows["place"].to_numpy()[row]
        release_memory()
        return pd.DataFrame({**{k: rows[k].to_numpy()[row] for k in KEY}, "start": place + first, "end": place + last + length})

    gram = F.xxhash64(F.substring("right", 1, gram_size(length)))
    spans = (surroundings("calm").withColumn("gram", gram).groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
             .applyInPandas(sort, f"{key}, {SPAN}"))
    if total["crowded"]:
        spans = spans.unionByName(_sort_crowded(surroundings("crowded"), length, bucket))
    return spans.groupBy(*KEY).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _sort_crowded(around: DataFrame, length: int, bucket: int) -> DataFrame:
    """Repeated strings at anchors whose gram occurs too often for one task.

    Strings that start ``low`` to ``high`` bytes before their anchor all hold the text from ``low`` bytes before it to
    ``length - high`` bytes after it. Only anchors that agree there can share such a string, so they are dealt by that text and
    sorted like all others. Where too many agree, the range is halved, which makes the text longer. A range of one
    value leaves nothing to sort: its text is the string.
    """
    sides, runs = ["side_1", "side_2"], "side_1 long, side_2 long, first long, last long"
    around = around.withColumns({"side_1": F.xxhash64("left", "right"), "side_2": F.xxhash64(F.lit(1), "left", "right")}).checkpoint()

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        found, first, last = repeated_strings(rows["key"].to_numpy(), rows["left"].tolist(), rows["right"].tolist(), rows["n"].to_numpy(),
                                              length, rows["low"].to_numpy(), rows["high"].to_numpy())
        release_memory()
        return pd.DataFrame({**{side: rows[side].to_numpy()[found] for side in sides}, "first": first, "last": last})

    found = []
    # Equal surroundings are sorted once, and repeat each other.
    waiting = around.groupBy(*sides, "left", "right").agg(F.sum("count").alias("n")).withColumns(
        {"low": F.lit(0).cast("long"), "high": F.lit(length - gram_size(length)).cast("long")}).checkpoint()
    while size := waiting.count():
        rows = waiting.withColumn("text", F.expr(f"substring(left, int(length(left) - low + 1), int(low)) || substring(right, 1, int({length} - high))"))
        rows = rows.withColumn("key", F.xxhash64("low", "high", "text"))
        crowded = rows.groupBy("key").count().filter(F.col("count") > bucket).select("key").checkpoint()
        crowded = small_side(crowded, 16 * crowded.count())
        found.append(rows.join(crowded, "key", "left_anti").drop("text")
                     .groupBy(F.pmod("key", F.lit(-(-size // bucket))).alias("bucket")).applyInPandas(sort, runs))
        rows = rows.join(crowded, "key", "left_semi")
        strings = rows.filter("low = high")
        again = strings.groupBy("low", "text").agg(F.sum("n").alias("n")).filter("n > 1").select("low", "text").checkpoint()
        found.append(strings.join(small_side(again, 2 * length * again.count()), ["low", "text"], "left_semi")
                     .select(*sides, (-F.col("low")).alias("first"), (-F.col("low")).alias("last")))
        halves = F.expr("array(named_struct('low', low, 'high', (low + high) div 2), named_struct('low', (low + high) div 2 + 1, 'high', high))")
        waiting = (rows.filter("low < high").select(*sides, "left", "right", "n", F.inline(halves))
                   .filter(f"length(left) >= low AND length(right) >= {length} - high").checkpoint())
    repeated = reduce(DataFrame.unionByName, found).checkpoint()
    return around.join(small_side(repeated, 40 * repeated.count()), sides).select(
        *KEY, (F.col("place") + F.col("first")).cast("int").alias("start"), (F.col("place") + F.col("last") + length).cast("int").alias("end"))


def small_side(df: DataFrame, size: int) -> DataFrame:
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def merge_spans(spans) -> list[tuple[int, int]]:
    """The maximal runs that sorted ranges cover."""
    out: list[tuple[int, int]] = []
    for s in spans if spans is not None else ():
        if out and s["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["start"], s["end"]))
    return out


def cut_runs(data: bytes, edges: list[int]) -> bytes:
    """``data`` without the runs, which are given as start, end, start, end and so on."""
    edges = [0, *edges, len(data)]
    return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])


def remove_repeats(docs: DataFrame, length: int = LENGTH, bucket: int = BUCKET) -> DataFrame:
    """Add ``kept`` (the bytes that are not repeated), ``n_bytes`` and ``n_spans`` (runs removed) to every row.

    Every occurrence of a repeated string goes, the first one too. A null text is empty. Texts below ``length``
    bytes stay whole, copies of longer ones lose everything. Columns of the added names are replaced.
    """
    @F.pandas_udf("array<int>")
    def merge(ranges: pd.Series) -> pd.Series:
        return pd.Series([[edge for run in merge_spans(r) for edge in run] for r in ranges], dtype=object)

    runs = find_repeats(docs, length, bucket).select(*KEY, merge("spans").alias("_runs")).checkpoint()
    size = runs.agg(F.count("*"), F.sum(F.size("_runs"))).first()
    kept = without(docs, "kept", "n_bytes", "n_spans")
    rows = with_text_key(kept).join(small_side(runs, 40 * size[0] + 4 * (size[1] or 0)), KEY, "left")

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"kept": [cut_runs(t.encode(), r) if r is not None else None for t, r in zip(texts, runs)],
                             "n_spans": [len(r) // 2 if r is not None else 0 for r in runs]})

    whole = F.coalesce("text", F.lit(""))
    rows = rows.withColumn("_cut", F.when(F.col("_runs").isNotNull(), cut(whole, F.col("_runs"))))
    return rows.select(*[F.col(f"`{c}`") for c in kept.columns], F.coalesce("_cut.kept", whole.cast("binary")).alias("kept"),
                       F.octet_length(whole).cast("long").alias("n_bytes"), F.coalesce("_cut.n_spans", F.lit(0).cast("long")).alias("n_spans"))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with its own columns and rows, repeated strings taken out of ``text`` and ``n_chars`` (if there) counted anew.

    A character of which only some bytes are left goes as a whole. A null text stays null.
    """
    @F.pandas_udf("string")
    def decode(kept: pd.Series) -> pd.Series:
        return pd.Series([k.decode(errors="ignore") for k in kept], dtype=object)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    left = remove_repeats(rows, length).withColumn("text", F.when(F.col("text").isNotNull(), decode("kept")))
    return left.select(*[F.col("text") if c == "text" else F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(f"row.`{c}`")
                         for c, kind in docs.dtypes])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    found = remove_repeats(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
