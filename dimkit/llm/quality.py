"""Document quality by co-training two classifiers that see different things.

One classifier sees the content: which kinds of characters follow one another
and how much the words repeat.  The other sees the page's metadata: language,
source, length and layout.  Each labels the unlabelled documents it is sure of
for the other, over some rounds; their calibrated scores are then combined.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from dimkit.llm.batches import texts, utf8, with_columns
from dimkit.llm.hashing import words
from dimkit.llm.models import class_sums, fit_logistic, newton_step, predict_logistic
from dimkit.llm.storage import stored

#: Labelled documents that the classifiers are trained on, at most.  Unlabelled ones all take part.
LABELLED_ROWS = 8000
#: Rounds of labelling.  Each refines the classifiers by one Newton step, which starts near its goal and reads every document once.
ROUNDS = 5
#: How sure a classifier has to be of a document to label it for the other.
SURE = 0.95

# Kinds of bytes: lower case, upper case, digits, blanks, line ends, other bytes, and signs by themselves or in groups.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "'\"",
          "|", "#*", "&%$", "()[]{}", "-_/\\", "<>=+~^`@"]
_KIND = np.full(256, len(_KINDS), np.int64)
for _i, _signs in enumerate(_KINDS):
    _KIND[list(_signs.encode())] = _i
_N = len(_KINDS) + 1
_BUCKETS = 32
CONTENT, METADATA = _N * _N + 3, 2 * _BUCKETS + 6


def content_view(column: pa.Array) -> np.ndarray:
    """Shares of the pairs of neighbouring characters by kind, and how varied the words are."""
    data, offsets = utf8(column)
    n, sizes = len(column), np.maximum(np.diff(offsets), 1)
    rows, kinds = np.repeat(np.arange(n), np.diff(offsets)), _KIND[data]
    pairs = np.bincount(rows[:-1] * _N * _N + kinds[:-1] * _N + kinds[1:], minlength=n * _N * _N)[:n * _N * _N] if len(data) else np.zeros(n * _N * _N)
    hashes, rows = words(data, offsets)
    count = np.bincount(rows, minlength=n)
    order = np.lexsort((hashes, rows))
    fresh = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])][:len(rows)]
    distinct = np.bincount(rows[order][fresh], minlength=n)
    again = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
    varied, some = distinct / np.maximum(count, 1), np.maximum(count, 1)
    return np.c_[np.sqrt(pairs.reshape(n, -1) / sizes[:, None]), varied, varied * np.log(some), again / some]


def metadata_view(language: list, source: list, column: pa.Array) -> np.ndarray:
    """Language and source, each in one of some buckets, and measures of length and layout."""
    data, offsets = utf8(column)
    n, sizes = len(column), np.diff(offsets)
    out = np.zeros((n, METADATA))
    for at, names in ((0, language), (_BUCKETS, source)):
        out[np.arange(n), [at + xxh32_intdigest(str(x)) % _BUCKETS for x in names]] = 1
    lines = np.bincount(np.searchsorted(offsets, np.flatnonzero(data == 10), "right") - 1, minlength=n) + 1
    blanks = np.bincount(np.searchsorted(offsets, np.flatnonzero(data == 32), "right") - 1, minlength=n) + 1
    out[:, -6:] = np.c_[np.log1p(sizes), np.log(lines), np.log1p(sizes / lines), sizes / blanks / 10, np.log1p(blanks / lines), sizes == 0]
    return out


class Model(NamedTuple):
    """Coefficients of both classifiers and of their combination."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return predict_logistic(self.combined, _margins(self, content, metadata))


def _margins(model: Model, *views: np.ndarray) -> np.ndarray:
    return np.stack([np.clip(v @ b[:-1] + b[-1], -10, 10) for v, b in zip(views, model)], axis=1)


Views = tuple[np.ndarray, np.ndarray]


def shared_sums(views: Views, betas: Views) -> np.ndarray:
    """The sums for a step of both classifiers, end to end, over what each one is sure of for the other."""
    out = []
    for i in (0, 1):
        p = predict_logistic(betas[1 - i], views[1 - i])
        sure = (p >= SURE) | (p <= 1 - SURE)
        out.append(class_sums(views[i][sure], (p[sure] > 0.5).astype(int), betas[i]).ravel())
    return np.concatenate(out)


def co_train(labelled: Views, quality: np.ndarray, pool: Callable[[Views], np.ndarray], rounds: int = ROUNDS) -> Model:
    """Fit both classifiers on ``labelled`` and on what they label for each other among the unlabelled documents.

    ``pool`` gives the :func:`shared_sums` of all those.  Every fifth labelled document is kept aside to calibrate and
    combine the classifiers.
    """
    aside = np.arange(len(quality)) % 5 == 0
    known, y = [v[~aside] for v in labelled], quality[~aside]
    betas = [fit_logistic(x, y) for x in known]
    for _ in range(rounds):
        parts = np.split(pool(tuple(betas)), [2 * (1 + len(betas[0]) + len(betas[0]) ** 2)])
        betas = [b + newton_step(class_sums(x, y, b) + part.reshape(2, -1), b) for x, b, part in zip(known, betas, parts)]
    model = Model(*betas, np.zeros(3))
    return model._replace(combined=fit_logistic(_margins(model, *(v[aside] for v in labelled)), quality[aside]))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    text = batch.column("text")
    return content_view(text), metadata_view(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), text)


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Model | None:
    """Co-train on a bounded sample, by hash, of the labelled documents and on all others.  None without both classes.

    A document without a quality in ``labels`` counts as unlabelled.  Rows that share an id share its label, the lower one
    if there are several; ids and labels that are null are ignored, and repeated rows count as often as they occur.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    labels = labels.where("doc_id is not null and quality is not null")

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array([x.astype(np.float32).tobytes() for x in v], pa.binary()) for v in _views(batch)]

    def matrix(column, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(column), np.float32).reshape(-1, width).astype(float)

    def sample(rows: DataFrame, n: int):
        chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).toPandas()  # at most n rows of small integers
        chosen = docs.sparkSession.createDataFrame(chosen, rows.schema)
        found = with_columns(docs.join(F.broadcast(chosen), "doc_id"), "text", compute, "content binary, metadata binary")
        found = found.select("doc_id", "quality", "content", "metadata").orderBy(F.xxhash64("doc_id", "content")).limit(2 * n).toPandas()
        return (matrix(found["content"], CONTENT), matrix(found["metadata"], METADATA)), found["quality"].to_numpy()

    known = labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    views, quality = sample(known, labelled_rows)
    if len(set(quality.tolist())) < 2:
        return None
    others = with_columns(docs, "text", compute, "content binary, metadata binary").select("doc_id", "content", "metadata")
    others = stored(others.join(labels.select("doc_id"), "doc_id", "left_anti").select("content", "metadata"))
    zero = np.zeros(sum(2 * (1 + k + k * k) for k in (CONTENT + 1, METADATA + 1)))

    def pool(betas: Views) -> np.ndarray:
        def add(batches):
            total = zero.copy()
            for batch in batches:
                own = matrix(batch.column("content").to_pylist(), CONTENT), matrix(batch.column("metadata").to_pylist(), METADATA)
                total += shared_sums(own, betas)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        sums = others.mapInArrow(add, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums))
        return sums.treeAggregate(zero, np.add, np.add)

    return co_train(views, quality, pool)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a document is good.  Nulls in any column count as a value of their own.

    Without a model every document scores 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array(shared.value.score(*_views(batch)) if shared.value else np.ones(batch.num_rows))]

    return with_columns(docs, "text", compute, "score double")


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality and whether to keep it; ``held_out`` marks the fifth whose labels are not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"not {HELD_OUT}")
    return score(docs, train(docs, labels)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))
