"""Ranked search for texts that share rare words with a query.

The index holds documents in shards.  A shard lists, for each term, the places
of its documents with their counts and lengths.  A query first adds up what its
short lists give to each document.  These sums then act as one more list, with
its own greatest value, beside the long lists: documents are visited in order
of place, those that cannot reach the best ones found so far are passed over,
and the lists that add little are only looked up for what is left.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.llm.batches import lists, slices, utf8
from dimkit.llm.hashing import words
from dimkit.llm.storage import stored

#: Bytes of text in a shard, about.
SHARD_BYTES = 1 << 25
#: Queries that are answered together.
QUERY_BLOCK = 1 << 10
#: A list is short if the longest of its query is at least this many times as long.
SHORT = 16
#: Places that are visited together.
VISITED = 1 << 12


class Index(NamedTuple):
    """Stored tables of :func:`build_index`."""

    #: ``shard``, ``place``, ``doc_id``, ``length``.
    documents: DataFrame
    #: ``shard``, ``term`` and arrays of equal length: ``places``, ``counts``, ``lengths``.
    postings: DataFrame


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> Index:
    """Index the whole text of every document, repeated rows included.

    Terms are runs of ASCII letters, ASCII digits and other characters beyond ASCII; A-Z count as a-z.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def shard(number: int, ids: list[pa.Array], parts: list[tuple]):
        """The row of a shard's documents, then those of its terms.  Places follow ``doc_id``, nulls last."""
        ids = pa.chunked_array(ids).combine_chunks()
        order = pc.sort_indices(ids).to_numpy().astype(np.int64)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        terms, rows, counts, lengths = (np.concatenate(x) for x in zip(*parts))
        lengths = lengths.astype(np.int32)
        places = place[rows]
        by_term = np.lexsort((places, terms))
        terms, places, counts, own = terms[by_term], places[by_term], counts[by_term], lengths[rows][by_term]
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
        sizes = np.diff(np.r_[starts, len(terms)])
        one = np.array([len(ids)])
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(
            1, pa.list_(pa.int32())), lists(lengths[order], one), lists(ids.take(pa.array(order)), one)], names)
        for i in range(0, len(starts), 1 << 14):
            some = slice(starts[i], starts[i] + sizes[i:i + (1 << 14)].sum())
            arrays = [lists(x[some], sizes[i:i + (1 << 14)]) for x in (places, counts, own)]
            some = terms[starts[i:i + (1 << 14)]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), number)), pa.array(some), *arrays,
                                              pa.nulls(len(some), pa.list_(ids.type))], names)

    names = ["shard", "term", "places", "counts", "lengths", "ids"]

    def index(batches):
        number, ids, parts, rows, size = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in slices(batches, text):
            data, offsets = utf8(batch.column(text))
            terms, at = words(data, offsets)
            order = np.lexsort((terms, at))
            terms, at = terms[order], at[order]
            first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (at[1:] != at[:-1])][:len(terms)])
            counts = np.diff(np.r_[first, len(terms)]).astype(np.int32)
            parts.append((terms[first], at[first] + rows, counts, np.bincount(at, minlength=batch.num_rows)))
            ids.append(batch.column(doc_id))
            rows, size = rows + batch.num_rows, size + len(data)
            if size >= shard_bytes:
                yield from shard(number, ids, parts)
                number, ids, parts, rows, size = number + 1, [], [], 0, 0
        if rows:
            yield from shard(number, ids, parts)

    found = stored(docs.select(doc_id, text).mapInArrow(
        index, f"shard long, term long, places array<int>, counts array<int>, lengths array<int>, ids array<{kind}>"))
    documents = found.where("term is null").select("shard", F.posexplode(F.arrays_zip("ids", "lengths")).alias("place", "own"))
    return Index(documents.select("shard", "place", F.col("own.ids").alias("doc_id"), F.col("own.lengths").alias("length")),
                 found.where("term is not null").select("shard", "term", "places", "counts", "lengths"))


def best_documents(found: list[tuple[np.ndarray, np.ndarray]], k: int, short: int = SHORT,
                   visited: int = VISITED) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents with the greatest sum above 0, equal ones by place.

    ``found`` has, for each term of the query, the places of its documents in ascending order and what it adds to them.
    """
    longest = max(len(p) for p, _ in found)
    sums = [x for x in found if len(x[0]) * short <= longest]
    sources = [x for x in found if len(x[0]) * short > longest]
    if sums:
        places, at = np.unique(np.concatenate([p for p, _ in sums]), return_inverse=True)
        total = np.zeros(len(places), np.int64)
        np.add.at(total, at, np.concatenate([v for _, v in sums]))
        sources.append((places, total))
    sources.sort(key=lambda x: -x[1].max())
    most = np.array([int(v.max()) for _, v in sources])
    beyond = np.r_[np.cumsum(most[::-1])[::-1], 0]  # what the sources from each one on can add at most
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for start in range(0, 1 + max(int(p[-1]) for p, _ in sources), visited):
        leading = int(np.searchsorted(-beyond, -least, "right"))  # without one of these, a document stays below the least
        if not leading:
            break
        total = np.zeros(visited, np.int64)
        for places, values in sources[:leading]:
            a, b = np.searchsorted(places, (start, start + visited))
            total[places[a:b] - start] += values[a:b]
        here = np.flatnonzero((total > 0) & (total + beyond[leading] >= least))
        total = total[here]
        for i, (places, values) in enumerate(sources[leading:], leading + 1):
            if not len(here):
                break
            at = np.minimum(np.searchsorted(places, here + start), len(places) - 1)
            total += np.where(places[at] == here + start, values[at], 0)
            near = total + beyond[i] >= least
            here, total = here[near], total[near]
        best, scores = np.r_[best, here + start], np.r_[scores, total]
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            least = max(1, int(scores[-1]))
    return best, scores


def search(index: Index, queries: DataFrame, item_id: str = "item_id", text: str = "text", k: int = 10,
           query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A document scores for each term of the query that it holds, more for rare terms and for terms that it repeats,
    less if it is long.  Scores are whole numbers; documents that score 0 are left out, and equal ones are ranked by
    ``doc_id``, nulls last.  Rows that share an id, or lack one, are one query; without terms it finds nothing.
    """
    kind = queries.schema[item_id].dataType.simpleString()

    def terms(batches):
        for batch in slices(batches, text):
            found, at = words(*utf8(batch.column(text)))
            yield pa.RecordBatch.from_arrays([batch.column(item_id).take(pa.array(at)), pa.array(found.view(np.int64))], ["item", "term"])

    corpus = index.documents.agg(F.count(F.expr("if(length > 0, 1, null)")), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, n_terms = corpus
    asked = queries.select(item_id, text).mapInArrow(terms, f"item {kind}, term long").distinct()
    blocks = -(-queries.count() // query_block) or 1
    asked = stored(asked.groupBy(F.pmod(F.xxhash64("item"), blocks).alias("block"), "term").agg(
        F.collect_list(F.struct("item")).alias("items")))  # as many as a block has queries
    frequency = index.postings.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(
        F.sum(F.size("places")).alias("frequency"))
    asked = stored(asked.join(frequency, "term"))  # of known size: the lists stay where they are if it can be broadcast

    def rank(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(table.column("places")).to_numpy()
        places, tf, length = (table.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("places", "counts", "lengths"))
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * f + 1))) for f in table.column("frequency").to_pylist()]
        values = np.repeat(weights, sizes) * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * length * n_docs // n_terms)))
        ends = np.cumsum(sizes)
        found = [(places[b - n:b], values[b - n:b]) for n, b in zip(sizes.tolist(), ends.tolist())]
        items = table.column("items").combine_chunks()
        ids = items.flatten().field("item")
        codes = pc.dictionary_encode(ids, null_encoding="encode")
        own = codes.indices.to_numpy()
        term = np.repeat(np.arange(len(items)), pc.list_value_length(items).to_numpy())
        order = np.argsort(own, kind="stable")
        best = [best_documents([found[t] for t in some], k) for some in np.split(term[order], np.cumsum(np.bincount(own))[:-1])]
        sizes = [len(p) for p, _ in best]
        return pa.table([codes.dictionary.take(pa.array(np.repeat(np.arange(len(best)), sizes))), pa.array(np.full(sum(sizes), key[0].as_py())),
                         pa.array(np.concatenate([p for p, _ in best])), pa.array(np.concatenate([s for _, s in best]))],
                        ["item", "shard", "place", "score"])

    found = index.postings.join(asked, "term").drop("term").groupBy("shard", "block").applyInArrow(
        rank, f"item {kind}, shard long, place long, score long")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"))
    found = found.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= k).drop("rank")
    found = found.join(index.documents, ["shard", "place"])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "shard", "place")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_id), "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each item of the table ``benchmark``."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
