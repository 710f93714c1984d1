"""Packing of tokenised documents into as few training sequences as possible.

Documents are dealt into partitions, and each partition packs its own by
best-fit decreasing.  Dual feasible functions give a number of sequences that
no packing of the partition can go below.  Where it is reached, all sequences
but the loosest are final.  The documents of that one, and those of all
sequences with room in partitions that miss their bound, are dealt anew and
packed again, for as long as this saves sequences.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm import bpe
from dimkit.llm.batches import lists, texts, with_columns
from dimkit.llm.storage import stored

#: Tokens in a sequence, and the token that ends each document.
CAPACITY, END = 4096, 1
#: Documents that one task packs.
PARTITION_ROWS = 1 << 17


def least_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``sizes`` goes below.

    Each dual feasible function maps sizes to weights such that what fits into a sequence weighs at most 1; the total
    weight, rounded up, is a bound.  Three families are tried, in whole numbers.
    """
    x, n = np.unique(sizes, return_counts=True)
    best = 0

    def weigh(weights: np.ndarray, whole: int) -> None:
        nonlocal best
        best = max(best, -(-int(weights @ n) // whole))

    for k in range(1, 33):  # round down to multiples of 1/k what is no multiple of 1/(k + 1)
        weigh(np.where((k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity), k * capacity)
    weigh(x, capacity)
    for t in np.unique(np.minimum(x, capacity - x)).tolist():
        if 0 < t <= capacity // 2:
            weigh(np.where(x > capacity - t, capacity, np.where(x < t, 0, x)), capacity)  # ignore the small beside the large
            parts = capacity // t
            small, large = 2 * (x // t), 2 * parts - 2 * ((capacity - x) // t)
            weigh(np.where(2 * x == capacity, parts, np.where(2 * x < capacity, small, large)), 2 * parts)
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each size, largest first, where it leaves the least room: the sequence and offset of each, and the room left in each sequence."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, room_left = 0, []  # a bit for each room that some sequence has
    place, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            own, room = len(room_left), capacity
            room_left.append(capacity)
        place[i], offset[i] = own, capacity - room
        room_left[own] = room - size
        by_room[room - size].append(own)
        rooms |= 1 << room - size
    return place, offset, np.array(room_left, np.int64)


def _packed(rows: DataFrame, size: str, capacity: int, partition_rows: int, turn: int) -> tuple[DataFrame, int]:
    """Pack ``rows`` by partitions, adding ``sequence_id``, ``offset`` and ``__open``: whether to pack the row again."""
    parts = max(1, -(-rows.count() // partition_rows))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes = table.column(size).to_numpy().astype(np.int64)
        place, offset, room = best_fit(sizes, capacity)
        again = room > 0
        if len(room) == least_sequences(sizes, capacity):
            again &= np.arange(len(room)) == np.argmax(room)
        table = table.drop_columns("__part").append_column("sequence_id", pa.array((turn << 56) + (key[0].as_py() << 24) + place))
        return table.append_column("offset", pa.array(offset)).append_column("__open", pa.array(again[place]))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "sequence_id long, offset long, __open boolean"])
    dealt = rows.withColumn("__part", F.monotonically_increasing_id() % parts)  # evenly, however many rows are equal
    return stored(dealt.groupBy("__part").applyInArrow(pack, schema)), parts


def pack(items: DataFrame, size: str = "length", capacity: int = CAPACITY, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """Put every row of ``items`` into a sequence: adds ``sequence_id`` and ``offset``, its place there.

    The sizes in a sequence add up to at most ``capacity``, and its rows follow one another without gaps from 0 on.
    All columns travel with the rows, so leave long ones out and join them later.  Equal rows are placed one by one.
    Rows whose size is null, below 1 or above ``capacity`` get null for both columns.
    """
    items = stored(items.drop("sequence_id", "offset", "__open"))
    fits = F.coalesce(F.col(size).between(1, capacity), F.lit(False))

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    packed, parts = _packed(items.where(fits), size, capacity, partition_rows, 0)
    done, left, turn = [packed.where("not __open")], packed.where("__open"), 0
    while parts > 1:
        turn += 1
        packed, parts = _packed(left.drop("sequence_id", "offset", "__open"), size, capacity, partition_rows, turn)
        if sequences(packed) >= sequences(left):
            break
        done.append(packed.where("not __open"))
        left = packed.where("__open")
    for rows in done:
        left = left.unionByName(rows)
    unplaced = items.where(~fits).select("*", *(F.lit(None).cast("long").alias(c) for c in ("sequence_id", "offset")))
    return left.drop("__open").unionByName(unplaced)


def split_documents(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Replace ``text`` by its tokens, in pieces of at most ``capacity``: one row for each ``piece``, numbered from 0.

    ``end`` follows each document's own tokens, so null and empty texts have one piece of one token.  Only longer
    documents are cut, and only their last piece may be shorter.  ``start`` counts the document's tokens before the piece,
    ``length`` its own, and ``ids`` holds them as little-endian 32-bit integers.
    """
    shared = bpe.shared_vocabulary(docs.sparkSession, vocabulary)
    last, step = np.array([end], "<i4").tobytes(), 4 * capacity

    def compute(batch: pa.RecordBatch) -> list:
        rows = [ids.astype("<i4").tobytes() + last for ids in bpe.loaded(shared.value).encode(texts(batch.column(text)))]
        pieces = [[ids[i:i + step] for i in range(0, len(ids), step)] for ids in rows]
        return [lists(pa.array([p for own in pieces for p in own], pa.binary()), np.array([len(p) for p in pieces]))]

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    cut = with_columns(docs, text, compute, "__pieces array<binary>").select(*kept, F.posexplode("__pieces").alias("piece", "ids"))
    return cut.select(*kept, "piece", (F.col("piece") * F.lit(capacity).cast("long")).alias("start"),
                      F.expr("length(ids) div 4").alias("length"), "ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 4096 tokens, with a checksum of its tokens, for the
    word-end vocabulary in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    pieces = split_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
