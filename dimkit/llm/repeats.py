"""Exact removal of long passages that occur more than once in a corpus.

Passages that could repeat are brought together by an anchor: the smallest hash
of a short substring within each window of the sought length, which equal
windows share.  The texts around equal anchors form a small collection of
documents whose suffix order is built column by column: each round inserts one
symbol of every document, re-sorts the collection by it as its Burrows-Wheeler
transform does, and updates the common prefixes of neighbours.  A common prefix
of the sought length is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dimkit.llm.batches import packed, slices, unpacked, utf8
from dimkit.llm.hashing import Substrings
from dimkit.llm.storage import checkpointed, stored

#: Bytes of a passage that may occur once only, and of the substrings that anchors are chosen from.
LENGTH, ANCHOR = 400, 64
#: Stretches that are sorted together in one task, and those of one anchor beyond which windows are hashed instead.
BLOCK, CROWD = 1 << 13, 1 << 16
_PAD = 0xFF  # never part of UTF-8


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Hash and position of each anchor, and the first and last window it stands for, over texts end to end."""
    width = length - anchor + 1
    n = len(data) - length + 1
    if n < 1:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    hashes = Substrings(data).every(anchor)
    ranked = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    ranked[:len(hashes)] = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(n + 1, np.int64)  # windows that lie within one text
    long = np.diff(offsets) >= length
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(whole)[:n])
    new = np.r_[True, (at[starts][1:] != at[starts][:-1]) | (np.diff(starts) != 1)][:len(starts)]
    low = starts[new]
    high = starts[np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]] if len(starts) else low
    return hashes[at[low]], at[low], low, high


def _repeated(groups: np.ndarray, texts: list[bytes], shifts: np.ndarray, length: int, width: int) -> np.ndarray:
    """By stretch and window: whether another stretch of its group has the same window.

    ``shifts`` says in which column each text starts, so that the anchors of a group stand in one column.
    """
    m = len(texts)
    columns = np.full((m, length + width - 1), _PAD, np.uint8)
    for row, shift, text in zip(columns, shifts.tolist(), texts):
        row[shift:shift + len(text)] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    group = np.cumsum(np.r_[0, groups[1:] != groups[:-1]]) << 8
    order, common = np.arange(m), np.zeros(m + 1, np.int32)  # common[i]: symbols shared by stretches i - 1 and i
    found = np.zeros((width, m), bool)
    for at, column in enumerate(columns):
        keys = group + column[order]
        if (keys[1:] < keys[:-1]).any():
            moved = np.argsort(keys, kind="stable")
            a, b = moved[:-1], moved[1:]
            spans = np.stack([np.minimum(a, b) + 1, np.maximum(a, b) + 1], axis=1).ravel()
            common[1:m] = np.minimum.reduceat(common, spans)[::2]
            order, keys = order[moved], keys[moved]
        common[1:m] = np.where(keys[1:] == keys[:-1], common[1:m] + 1, 0)
        if at >= length - 1:
            found[at - length + 1, order[np.maximum(common[:-1], common[1:]) >= length]] = True
    return found.T


_COVERED = pa.schema([("key", pa.binary()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.binary())])


def _match(batches: Iterator[pa.RecordBatch], length: int, anchor: int, crowd: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the stretches in ``batches``, which are sorted by anchor hash.

    Stretches of anchors with more than ``crowd`` of them are returned with their text instead.
    """
    width = length - anchor + 1

    def compare(rows: pa.Table) -> pa.RecordBatch:
        hashes = rows["hash"].to_numpy()
        low, at = rows["low"].to_numpy(), rows["at"].to_numpy()
        own = low[:, None] <= at[:, None] - width + 1 + np.arange(width)
        own &= at[:, None] - width + 1 + np.arange(width) <= rows["high"].to_numpy()[:, None]
        found = _repeated(hashes, rows["text"].to_pylist(), low - at + width - 1, length, width) & own
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        start = at[row] - width + 1
        return pa.RecordBatch.from_arrays([rows["key"].combine_chunks().take(pa.array(row)), pa.array(start + first),
                                           pa.array(start + last - 1 + length), pa.nulls(len(row), pa.binary())], schema=_COVERED)

    def crowded(rows: pa.Table) -> pa.RecordBatch:
        return pa.Table.from_arrays([rows["key"], rows["low"], rows["high"], rows["text"]], schema=_COVERED).combine_chunks().to_batches()[0]

    held, last, block = None, None, min(BLOCK, crowd)
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        while held.num_rows >= block:
            hashes = held["hash"].to_numpy()
            cut = int(np.searchsorted(hashes, hashes[-1]))  # the last anchor's stretches may go on
            if last == hashes[0]:  # the rest of a crowd
                cut = int(np.searchsorted(hashes, last, "right"))
                yield crowded(held.slice(0, cut))
            elif cut:
                yield compare(held.slice(0, cut))
            elif held.num_rows > crowd:
                last, cut = hashes[0], held.num_rows
                yield crowded(held)
            else:
                break
            held = held.slice(cut)
    if held is not None and held.num_rows:
        hashes = held["hash"].to_numpy()
        cut = int(np.searchsorted(hashes, last, "right")) if last is not None and hashes[0] == last else 0
        if cut:
            yield crowded(held.slice(0, cut))
        if cut < held.num_rows:
            yield compare(held.slice(cut))


def _crowded_spans(stretches: DataFrame, length: int) -> DataFrame:
    """The same spans for stretches of any number, from a row for each of their windows."""

    def run(batches):
        for batch in slices(batches, "text", 1 << 14):
            rows = [(xxh3_128_digest(r["text"][i:i + length]), r["key"], r["start"] + i)
                    for r in batch.to_pylist() for i in range(r["end"] - r["start"] + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.int64()))],
                                             ["window", "key", "start"])

    windows = stretches.select("key", "start", "end", "text").mapInArrow(run, "window binary, key binary, start long")
    place = F.xxhash64("key", "start")
    again = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    return windows.join(again, "window", "left_semi").select("key", "start", (F.col("start") + length).alias("end"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts somewhere else.

    One row per different text: its ``key`` (an MD5 digest), ``n_bytes``, the removed ``spans`` as starts and ends,
    and the ``kept`` bytes.  A null text is empty.  Texts that occur in several rows repeat as a whole if they are
    long enough.  Overlapping repeats count, and all are judged on the input.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.select(F.unhex(F.md5("text")).alias("key"), "doc_id", "text")
    texts = checkpointed(docs.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    def find(batches):
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            hashes, at, low, high = anchors(data, offsets, length, anchor)
            row = np.searchsorted(offsets, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array((at - offsets[row]).astype(np.int32)),
                 pa.array((at - low).astype(np.int16)), pa.array((high - low).astype(np.int16))], ["key", "hash", "at", "before", "more"])

    found = stored(docs.select("key", "text").mapInArrow(find, "key binary, hash long, at int, before short, more short"))
    place = F.xxhash64("key", "at")
    again = found.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("hash")
    marked = found.join(again, "hash", "left_semi").groupBy("key").agg(
        F.collect_set(F.struct("hash", "at", "before", "more")).alias("anchors"))  # as many as fit into one text
    once = texts.select(F.col("key").alias("own"), "first", "copies")
    same = (F.col("key") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first"))
    marked = marked.withColumnRenamed("key", "own").join(once, "own").select("own", "first", "anchors")

    def cut(batches):
        schema = pa.schema([("hash", pa.int64()), ("key", pa.binary()), ("at", pa.int32()), ("low", pa.int32()),
                            ("high", pa.int32()), ("text", pa.binary())])
        for batch in slices(batches, "text"):
            rows, seen = [], {}
            for data, key, own in zip(unpacked(batch.column("text")), *(batch.column(c).to_pylist() for c in ("key", "anchors"))):
                for a in own:
                    low, high = a["at"] - a["before"], a["at"] - a["before"] + a["more"]
                    stretch = data[low:high + length]
                    twin = seen.setdefault((a["hash"], a["before"], stretch), len(rows))
                    rows.append((a["hash"], key, a["at"], low, high, stretch if twin == len(rows) else None))
                    if twin < len(rows) - 1:  # seen here before: both repeat, and one is enough to compare with others
                        rows.append((*rows[twin][:5], None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                             [pa.nulls(0, f.type) for f in schema], schema=schema)

    stretches = packed(docs.where(F.octet_length("text") >= length), "text").join(marked, same).select("key", "text", "anchors").mapInArrow(
        cut, "hash long, key binary, at int, low int, high int, text binary")
    # rows without a text need no comparison, so they are dealt out by their document
    dealt = stretches.repartition(F.when(F.col("text").isNull(), F.xxhash64("key")).otherwise(F.col("hash"))).sortWithinPartitions("hash")

    def match(batches):
        def compared():
            for batch in batches:
                done = batch.filter(batch.column("text").is_null())
                ready.append(done)
                yield batch.filter(batch.column("text").is_valid())

        def flushed():
            while ready:
                done = ready.pop()
                if done.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [done.column("key"), done.column("low").cast(pa.int64()), pa.array(done.column("high").to_numpy().astype(np.int64) + length),
                         pa.nulls(done.num_rows, pa.binary())], schema=_COVERED)

        ready: list[pa.RecordBatch] = []
        for spans in _match(compared(), length, anchor, crowd):
            yield spans
            yield from flushed()
        yield from flushed()

    covered = checkpointed(dealt.mapInArrow(match, "key binary, start long, end long, text binary"))
    spans = covered.where("text is null").select("key", "start", "end").unionByName(
        _crowded_spans(covered.where("text is not null"), length))
    spans = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = once.join(spans.withColumnRenamed("key", "own"), "own", "left")

    def remove(batches):
        schema = pa.schema([("key", pa.binary()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for batch in slices(batches, "text"):
            out = []
            for data, row in zip(unpacked(batch.column("text")), batch.drop_columns(["text"]).to_pylist()):
                merged = []
                repeated = [(0, len(data))] if row["copies"] > 1 and len(data) >= length else []
                for start, end in repeated or [(s["start"], s["end"]) for s in row["spans"] or ()]:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for s in merged for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"key": row["key"], "n_bytes": len(data), "kept": kept, "spans": [{"start": a, "end": b} for a, b in merged]})
            yield pa.RecordBatch.from_pylist(out, schema)

    removed = packed(docs, "text").join(spans, same).select("key", "text", "copies", "spans").mapInArrow(
        remove, "key binary, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    return removed


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the bytes and spans that repeat elsewhere, and a digest of the bytes that are left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    texts = remove_repeats(docs).select("key", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                                        F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(["key"])
    keys = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    return keys.join(texts, "key", "left").drop("key")
