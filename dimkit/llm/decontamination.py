"""Find benchmark text inside training documents by winnowing.

Both sides keep the smallest hash of every few consecutive word k-grams.  Two
texts that share a long enough span keep the same hash inside it, so a match
of the kept hashes misses no shared span; each hit is then extended word by
word to the whole span that the two texts share.  The hashes of a benchmark of
bounded size are looked up where the documents lie; those of a larger one are
joined with the documents' hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.batches import lists, slices, utf8, with_columns
from dimkit.llm.hashing import runs, words
from dimkit.llm.storage import stored

#: Words of a shared span that count as contamination.
SPAN_WORDS = 10
#: Words of a k-gram; the winnowing window is what still fits into a span.
GRAM_WORDS = 5
#: Bytes of text up to which a benchmark is sent to all tasks.
INDEX_BYTES = 32 << 20
#: Shares into which the documents with a hash are dealt, as some hashes are frequent.
SHARES = 16
_FILTER_BITS = 20


def winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the grams that are the smallest of some ``window`` consecutive ones, ties included."""
    n = len(grams) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for i in range(1, window):
        np.minimum(least, grams[i:i + n], out=least)
    kept = np.zeros(len(grams), bool)
    for i in range(window):
        kept[i:i + n] |= grams[i:i + n] == least
    return np.flatnonzero(kept)


class _Lookup:
    """Positions by hash, behind a bit table that turns most misses away."""

    def __init__(self, hashes: np.ndarray, positions: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.positions = hashes[order], positions[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of an index into ``hashes`` and a position that has the same hash."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, hashes[maybe], "left")
        high = np.searchsorted(self.hashes, hashes[maybe], "right")
        for i in np.flatnonzero(high > low).tolist():
            for p in self.positions[low[i]:high[i]].tolist():
                yield int(maybe[i]), p


class BenchmarkIndex:
    """The words of some benchmark items, with look-ups for their windows."""

    def __init__(self, ids: list, item_texts: list[str], span: int, gram: int):
        self.ids, self.span, self.gram = ids, span, gram
        self.words, rows = words(*utf8(pa.array(item_texts, pa.string())))
        self.bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
        self.item = rows
        lengths = np.diff(self.bounds)
        grams = runs(self.words, gram)
        kept = [a + winnowed(grams[a:b - gram + 1], span - gram + 1)
                for a, b in zip(self.bounds[:-1], self.bounds[1:]) if b - a >= span]
        kept = np.concatenate(kept) if kept else np.zeros(0, np.int64)
        self.long = _Lookup(grams[kept], kept)
        self.short = {}  # items of fewer words than a span, by length: each is one window
        for n in set(lengths[(lengths > 0) & (lengths < span)].tolist()):
            at = self.bounds[:-1][lengths == n]
            self.short[n] = _Lookup(runs(self.words, n)[at], at)

    def find(self, text: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Shared spans as (first word, word after the last, item), for the words of documents end to end."""
        grams = runs(text, self.gram)
        kept = winnowed(grams, self.span - self.gram + 1)
        done: dict[tuple[int, int], int] = {}
        for i, q in self.long.hits(grams[kept]):
            p, item = int(kept[i]), self.item[q]
            if p < done.get((item, p - q), 0):
                continue
            a, b = self.bounds[item:item + 2].tolist()
            first, last = bounds[rows[p]:rows[p] + 2].tolist()
            low = high = p
            while low > first and low - p + q > a and text[low - 1] == self.words[low - 1 - p + q]:
                low -= 1
            while high < last and high - p + q < b and text[high] == self.words[high - p + q]:
                high += 1
            done[item, p - q] = high
            if high - low >= self.span:
                yield low, high, item
        for n, lookup in self.short.items():
            for p, q in lookup.hits(runs(text, n)):
                if p + n <= bounds[rows[p] + 1] and np.array_equal(text[p:p + n], self.words[q:q + n]):
                    yield p, p + n, self.item[q]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", span_words: int = SPAN_WORDS, gram_words: int = GRAM_WORDS,
                       block_bytes: int = INDEX_BYTES) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words`` counts the document's words, ``hit_words`` lists the positions of those inside a shared span of
    ``span_words`` words or inside a whole shorter item, and ``items`` the ids of the items that such spans come
    from, as strings, sorted.  Null and empty texts have no words, and items without words match nothing.  An item
    without an id still marks words.  Repeated items and documents are each judged alike.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("item")).where("item is not null")
    if (items.agg(F.sum(F.octet_length("item"))).first()[0] or 0) > block_bytes:
        return _mark_by_join(docs, items, text, span_words, gram_words)
    rows = items.collect()  # at most block_bytes of text
    index = BenchmarkIndex([r.id for r in rows], [r["item"] for r in rows], span_words, gram_words)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    docs = with_columns(docs, text, _search(shared, text), "n_words long, hit_words array<int>, items array<string>")
    return docs.withColumn("items", F.array_sort("items"))


def _fingerprints(texts: DataFrame, text: str, span: int, gram: int, sizes: list[int] | None) -> DataFrame:
    """The ``hash`` of each kept gram of a text (``size`` 0), and of its runs of as many words as short items have.

    ``sizes`` lists those numbers of words.  Without it the texts are items: a short one has one run, the whole of it.
    """

    def run(batches):
        for batch in slices(batches, text):
            found, rows = words(*utf8(batch.column(text)))
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            length = np.diff(bounds)
            kept = winnowed(runs(found, gram), span - gram + 1)
            parts = [(rows[kept], runs(found, gram)[kept], 0)]
            for n in range(1, span) if sizes is None else sizes:
                own = runs(found, n)
                at = bounds[:-1][length == n] if sizes is None else np.arange(len(own))
                parts.append((rows[at], own[at], n))
            for row, hashes, n in parts:
                unique = np.unique(np.stack([row.astype(np.uint64), hashes]), axis=1)
                key = batch.column("key").take(pa.array(unique[0].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([key, pa.array(unique[1].view(np.int64)), pa.array(np.full(len(key), n, np.int32))],
                                                 ["key", "hash", "size"])

    return texts.select("key", text).mapInArrow(run, "key binary, hash long, size int")


def _mark_by_join(docs: DataFrame, items: DataFrame, text: str, span: int, gram: int) -> DataFrame:
    """:func:`mark_contamination` for a benchmark of any size.

    Equal texts are searched once.  Each pair of a document and an item with a common hash is compared by itself.
    """
    items = stored(items.groupBy(F.unhex(F.md5("item")).alias("key")).agg(F.first("item").alias("item"), F.collect_set("id").alias("ids")))
    grams = stored(_fingerprints(items, "item", span, gram, None))
    sizes = [r.size for r in grams.where("size > 0").select("size").distinct().collect()]  # fewer than a span has words
    whole = docs.select(F.unhex(F.md5(text)).alias("key"), F.col(text).alias("text")).where("key is not null").dropDuplicates(["key"])
    share = F.pmod(F.xxhash64("key"), SHARES).cast("int").alias("share")
    dealt = grams.select(F.col("key").alias("item_key"), "hash", "size", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    met = _fingerprints(whole, "text", span, gram, sizes).select("*", share).join(dealt, ["hash", "size", "share"])
    met = met.select(F.col("key").alias("own"), "item_key").distinct()
    pairs = whole.join(met, F.col("key") == F.col("own")).select("item_key", F.col("key").alias("own"), "text")
    pairs = pairs.join(items, F.col("item_key") == F.col("key")).select("own", "text", "item", "ids")

    def compare(batch: pa.RecordBatch) -> list:
        hits = []
        for own, item in zip(batch.column("text"), batch.column("item")):
            hashes, rows = words(*utf8(pa.array([own.as_py()], pa.string())))
            index = BenchmarkIndex([0], [item.as_py()], span, gram)
            hits.append(sorted({i for a, b, _ in index.find(hashes, rows, np.array([0, len(hashes)])) for i in range(a, b)}))
        return [pa.array(hits, pa.list_(pa.int32()))]

    hits = stored(with_columns(pairs, "text", compare, "hits array<int>").select("own", "hits", "ids").where("size(hits) > 0"))
    marked = hits.select("own", F.explode("hits").alias("hit")).groupBy("own").agg(F.array_sort(F.collect_set("hit")).alias("__hits"))
    named = hits.select("own", F.explode("ids").alias("id")).groupBy("own").agg(F.array_sort(F.collect_set("id")).alias("__items"))
    found = marked.join(named.withColumnRenamed("own", "__named"), F.col("own") == F.col("__named"), "left").drop("__named")
    found = found.withColumnRenamed("own", "__own")

    def count(batch: pa.RecordBatch) -> list:
        _, rows = words(*utf8(batch.column(text)))
        return [pa.array(np.bincount(rows, minlength=batch.num_rows))]

    docs = with_columns(docs, text, count, "n_words long").drop("hit_words", "items")
    docs = docs.join(found, F.unhex(F.md5(F.col(text))) == F.col("__own"), "left")
    return docs.withColumns({"hit_words": F.coalesce("__hits", F.array().cast("array<int>")),
                             "items": F.coalesce("__items", F.array().cast("array<string>"))}).drop("__own", "__hits", "__items")


def _search(shared, text: str):
    def compute(batch: pa.RecordBatch) -> list:
        index, n = shared.value, batch.num_rows
        hashes, rows = words(*utf8(batch.column(text)))
        bounds = np.searchsorted(rows, np.arange(n + 1))
        hit, items = np.zeros(len(hashes), bool), defaultdict(set)
        for low, high, item in index.find(hashes, rows, bounds):
            hit[low:high] = True
            if index.ids[item] is not None:
                items[int(rows[low])].add(str(index.ids[item]))
        at = np.flatnonzero(hit)
        own = (at - bounds[rows[at]]).astype(np.int32)
        return [pa.array(np.diff(bounds)), lists(own, np.bincount(rows[at], minlength=n)),
                pa.array([list(items.get(r, ())) for r in range(n)], pa.list_(pa.string()))]

    return compute


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark items cover and a digest of those items' ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = F.size("hit_words").cast("long")
    return mark_contamination(docs, benchmark).select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
