"""Document fingerprints from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases by looking at a few
neighbouring symbols only; phrases are named after their content, and the names
are parsed again, level by level.  Equal passages are therefore cut into the same
named phrases inside, wherever they stand.  The fingerprint keeps the smallest
name in each of a fixed number of slots, of the longer phrases.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.llm.batches import SLICE_BYTES, slices, texts
from dimkit.llm.hashing import mixed
from dimkit.llm.storage import checkpointed

#: Levels whose phrases a fingerprint describes: about 10, 30 and 80 characters long.
LEVELS = (2, 3, 4)
#: Slots of each level, of 16 bits.
SLOTS = 32
_EMPTY = 0xFFFF


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tossed(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One round of coin tossing: the lowest bit in which a symbol differs from the one before, and its value there."""
    one = names.dtype.type(1)
    apart = np.empty_like(names)
    np.bitwise_xor(names[1:], names[:-1], out=apart[1:])
    apart[first] = 1
    lowest = apart & (~apart + one)
    return 2 * np.bitwise_count(lowest - one) + ((names & lowest) != 0)


def parse(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's symbols into phrases: the phrases' names and rows.

    A run of one symbol counts as a single one.  Among unequal neighbours, four rounds of coin tossing leave labels
    below six, and a phrase starts at every label that is smaller than both of its neighbours.
    """
    if not len(names):
        return names, rows
    new = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=new[1:])
    new[1:] |= rows[1:] != rows[:-1]
    if not new.all():
        starts = np.flatnonzero(new)
        lengths = np.diff(np.r_[starts, len(names)])
        names, rows = names[starts], rows[starts]
        long = np.flatnonzero(lengths > 1)
        names[long] = mixed(names[long] + lengths[long].astype(np.uint64) * _STEP)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    labels = names
    for _ in range(4):
        labels = _tossed(labels, first)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])
    cut[np.r_[first[1:] - 1, first[first < len(cut) - 1] + 1]] = False  # no phrase of one symbol at either end
    cut[first] = True
    before = np.r_[names[:1], names[:-1]] * _STEP
    before[cut] = 0
    starts = np.flatnonzero(cut)
    return mixed(np.add.reduceat(mixed(names + before), starts)), rows[starts]


def fingerprints(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of slots for each text; ``points`` are the code points of all texts end to end."""
    n = len(offsets) - 1
    out = np.full((n, len(LEVELS), SLOTS), _EMPTY, np.uint16)
    names, rows = mixed(points.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(n), np.diff(offsets))
    for level in range(1, max(LEVELS) + 1):
        names, rows = parse(names, rows)
        if level in LEVELS:
            slot = (names >> np.uint64(32)) % np.uint64(SLOTS)
            at = (rows * len(LEVELS) + LEVELS.index(level)) * SLOTS + slot.astype(np.int64)
            np.minimum.at(out.reshape(-1), at, (names % np.uint64(_EMPTY)).astype(np.uint16))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, the share of slots that agree among those either one fills, averaged over the levels that have any."""
    filled = ((a != _EMPTY) | (b != _EMPTY)).sum(axis=2)
    same = ((a == b) & (a != _EMPTY)).sum(axis=2)
    levels = (filled > 0).sum(axis=1)
    shares = np.where(filled > 0, same / np.maximum(filled, 1), 0).sum(axis=1)
    return np.where(levels > 0, shares / np.maximum(levels, 1), 1.0)


def _joined(rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts end to end, and where each text starts."""
    return np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, rows)])


def _compared(held: list[tuple], following: str) -> pa.RecordBatch:
    """Results for documents whose texts are followed by one another, the last by ``following``."""
    own = [t for _, t in held]
    after = [*own[1:], following]
    edited = [t[:len(t) - len(t) // 4] + n[:len(t) // 4] for t, n in zip(own, after)]
    prints, changed = fingerprints(*_joined([*own, following])), fingerprints(*_joined(edited))
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _ in held], pa.int64()), pa.array([len(t) for t in own], pa.int64()),
        pa.array([sha256(t.encode()).hexdigest() for t in edited]),
        pa.array([p.tobytes().hex() for p in prints[:-1]]), pa.array([p.tobytes().hex() for p in changed]),
        pa.array(likeness(prints[:-1], changed)), pa.array(likeness(prints[:-1], prints[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and its text with the end replaced by the start of the next document.

    The next document is that of the next higher ``doc_id``, after the last one the first; equal ids are ordered by
    text, and rows without an id come first.  The last quarter of a text's code points, rounded down, is replaced by
    as many from the next text, or by all it has.  Null texts are empty.  Equal texts have equal fingerprints, and
    texts too short for any phrase are as like as can be.

    Documents are sorted over all tasks; each compares its own, and the one at each task's end, which needs the first
    document of the next task, is compared afterwards.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches):
        task, first, last = TaskContext.get().partitionId(), None, None
        for batch in slices(batches, "text", SLICE_BYTES >> 1):
            held = [*([last] if last else []), *zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")))]
            first, last = first or held[0], held.pop()
            if held:
                done = _compared(held, last[1])
                ends = [pa.nulls(len(held), t) for t in (pa.int32(), pa.string(), pa.string())]
                yield pa.RecordBatch.from_arrays([*done.columns, *ends], [*done.schema.names, "task", "first", "last"])
        if last:
            rows = [{"doc_id": last[0], "task": task, "first": first[1], "last": last[1]}]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                ("near_edited", pa.float64()), ("near_next", pa.float64()), ("task", pa.int32()), ("first", pa.string()), ("last", pa.string())]))

    found = checkpointed(ordered.mapInArrow(run, f"{_RESULT}, task int, first string, last string"))
    ends = found.where("task is not null").select("doc_id", "task", "first", "last")
    following = ends.select((F.row_number().over(Window.orderBy("task")) - 1).alias("place"), "task")  # a row for each task
    n = F.greatest(F.lit(1), F.count("*").over(Window.partitionBy()))
    following = following.withColumn("before", F.pmod(F.col("place") - 1, n))
    places = following.select("task", "place")
    previous = following.select(F.col("task").alias("next_task"), F.col("before").alias("place"))
    pairs = places.join(previous, "place").select("task", "next_task")
    firsts = ends.select(F.col("task").alias("next_task"), F.col("first").alias("following"))
    ends = ends.select("doc_id", "task", "last").join(pairs, "task").join(firsts, "next_task").select("doc_id", "last", "following")

    def finish(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield _compared([(row["doc_id"], row["last"])], row["following"])

    return found.where("task is null").drop("task", "first", "last").unionByName(ends.mapInArrow(finish, _RESULT))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and its likeness to that text and to the next document."""
    return compare_with_next(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
