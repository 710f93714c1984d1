"""Near-duplicate documents by SimHash, found with an inverted index on the bytes of the fingerprints.

Two 64-bit fingerprints that differ in at most four bits have at least four of
their eight bytes in common.  The index lists fingerprints by the bytes at some
positions, pairs that meet there are tallied against that minimum and verified
by their distance, and links are followed to whole groups.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimkit.llm.batches import utf8, with_columns
from dimkit.llm.components import connected_components
from dimkit.llm.hamming import Close, agreeing_masks, hamming_links, within
from dimkit.llm.storage import checkpointed

SHINGLE_WORDS = 4
DISTANCE = 4
_hash = partial(xxh64_intdigest, seed=42)
_LANES = np.uint64(0x0101010101010101)  # the lowest bit of each byte
_SHIFTS = np.arange(8, dtype=np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row the 64-bit number whose bits are set in more than half of its hashes; 0 for a row without any.

    ``hashes`` holds the rows end to end, ``counts`` the number of hashes in each.
    """
    out = np.zeros(len(counts), np.uint64)
    some = counts[counts > 0]
    if len(some):
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(some) - some, some)
        lanes = (hashes[:, None] >> _SHIFTS) & _LANES  # eight counters to a word, which hold up to 255 hashes
        sums = np.add.reduceat(lanes, np.flatnonzero(place % 255 == 0), axis=0).view(np.uint8).reshape(-1, 64)
        parts = -(-some // 255)
        totals = np.add.reduceat(sums.astype(np.int64), np.cumsum(parts) - parts, axis=0).reshape(-1, 8, 8)  # shift, byte
        bits = 2 * totals.transpose(0, 2, 1) > some[:, None, None]
        out[counts > 0] = np.packbits(bits.reshape(-1, 64), axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of ``size`` words, or of all words of a shorter text."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:max(1, len(words) - size + 1)].tolist(), ends[min(size, len(words)) - 1:].tolist()
    return np.fromiter(map(_hash, map(joined.__getitem__, map(slice, starts, ends))), np.uint64, len(starts))


def with_fingerprint(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, a signed 64-bit integer, to every document: that of its word shingles, repeats included."""

    def compute(batch: pa.RecordBatch) -> list:
        data, offsets = utf8(batch.column(text))
        data = data.tobytes()
        hashes = [shingle_hashes(data[a:b], size) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return [pa.array(majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes])).view(np.int64))]

    return with_columns(docs, text, compute, "simhash long")


def _byte_blocks(n: int) -> list[int]:
    return [0xFF << 8 * i for i in range(n)]


_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


def common_bytes(bits: np.ndarray) -> np.ndarray:
    """In how many of their eight bytes pairs of fingerprints agree, given their differing bits."""
    differing = (((bits & _LOW_BITS) + _LOW_BITS) | bits) & ~_LOW_BITS  # the highest bit of each byte that differs
    return 8 - np.bitwise_count(differing)


def tallied_within(distance: int) -> Close:
    """Pairs that share as many bytes as the distance guarantees, verified by their distance."""
    least, near = 8 - distance, within(distance)

    def close(bits: np.ndarray) -> np.ndarray:
        kept = common_bytes(bits) >= least
        kept[kept] = near(bits[kept])
        return kept

    return close


def _firsts(prints: DataFrame, key: Column, distance: int) -> DataFrame:
    """For each ``simhash`` the smallest ``key`` in its group of near copies, as ``first``."""
    groups = checkpointed(prints.groupBy("simhash").agg(F.min(key).alias("own")))
    masks = agreeing_masks(_byte_blocks, distance, groups.count(), load=16)
    roots = connected_components(hamming_links(groups.select("simhash"), distance, masks, tallied_within(distance)))
    roots = groups.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "own", F.coalesce("root", "simhash").alias("root"))
    return roots.join(roots.groupBy("root").agg(F.min("own").alias("first")), "root").select("simhash", "first")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``, the smallest id in its group.

    Documents belong together when a chain of fingerprints, each within ``distance`` bits of the next, leads from
    one to the other.  Equal fingerprints are compared once, whatever the number of their documents.  Null, empty
    and blank texts have fingerprint 0 and are linked like any other.  Repeated rows are all returned; a document
    without an id takes part, and its group's id is null only if no member has one.
    """
    prints = checkpointed(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")), "__text", size)
                          .drop("__text"))
    firsts = _firsts(prints, F.col("doc_id"), distance).withColumnRenamed("first", "component_id")
    return prints.join(firsts, "simhash", "left").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                         distance: int = DISTANCE) -> DataFrame:
    """Keep one document of each group: that with the smallest id, and of several with this id the smallest digest.

    Ids need not be unique or known: documents that are no near copies all stay, whatever their ids.  One without an
    id is kept only where no member of its group has one.
    """
    digest = F.unhex(F.md5(text))
    keyed = docs.select(F.col(doc_id).alias("id"), digest.alias("digest"), F.col(text).alias("__text"))
    prints = with_fingerprint(keyed, "__text", size).select("simhash", F.struct(F.col("id").isNull().alias("unknown"), "id", "digest").alias("key"))
    kept = _firsts(prints, F.col("key"), distance).select(F.col("first.id").alias("__id"), F.col("first.digest").alias("__kept")).distinct()
    own = docs.withColumn("__digest", digest)
    same = own[doc_id].eqNullSafe(kept["__id"]) & own["__digest"].eqNullSafe(kept["__kept"])
    return own.join(kept, same, "left_semi").dropDuplicates([doc_id, "__digest"]).drop("__digest")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the smallest id of the near copies it belongs to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
