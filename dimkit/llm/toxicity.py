"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: beginnings of words that toxic
documents contain far more often than clean ones.  Texts are folded first, so
that letters of other alphabets and digits that stand for a letter read like
it; an Aho-Corasick automaton then finds all terms in one pass, phrases known
from clean documents cancel the terms that begin them, and the weight found is
related to the text's length.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.batches import slices, texts, with_columns
from dimkit.llm.models import fit_logistic, predict_logistic

#: Labelled rows that a lexicon is learned from, at most.
SAMPLE_ROWS = 8000
#: Terms of a lexicon, at most; those that most toxic documents contain come first.
TERMS = 5000
#: Letters of a term: a word's beginning of at least and at most so many.
SHORTEST, LONGEST = 4, 10
#: A term's or phrase's documents, and how many times likelier it is in one class.
LEAST_DOCS, LEAST_ODDS = 5, 20

# Letters and digits that are read as the Latin letter below them.
LOOKALIKES = str.maketrans("аеорсухівкмнтԁɡαεικνορτυχ0134578@$",
                           "aeopcyxibkmhtdgaeiknoptuxoieastbas")
_BLANKS = {c: " " for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$"}


def folded(text: str) -> str:
    """Lower case, look-alikes replaced, other ASCII signs as blanks, and a blank at the start."""
    return " " + text.lower().translate(_BLANKS | LOOKALIKES)


def _terms(text: str) -> set[str]:
    found = set()
    for word in set(folded(text).split()):
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


def _counted(sample: DataFrame, found_in) -> DataFrame:
    """Per term: toxic and clean documents of ``sample`` that contain it, added up in each task before the shuffle."""

    def run(batches):
        for batch in slices(batches, "text", 8 << 20):
            counts = Counter(), Counter()
            for text, toxic in zip(texts(batch.column("text")), batch.column("toxic").to_pylist()):
                counts[toxic].update(found_in(text))
            terms = [*(counts[0] | counts[1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                ["term", "clean", "toxic"])

    counted = sample.select("text", "toxic").mapInArrow(run, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


class Lexicon:
    """Term weights, exception phrases, and the coefficients that turn what is found into a score."""

    def __init__(self, terms: dict[str, float], exceptions: set[str], beta: np.ndarray | None = None):
        self.terms, self.exceptions, self.beta = terms, exceptions, beta

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, -1.0))
        found.make_automaton()
        return found


def _matches(found: ahocorasick.Automaton, text: str) -> dict[int, float]:
    """The heaviest term at each word's start; words that begin an exception phrase are left out."""
    best: dict[int, float] = {}
    if len(found):
        for end, (length, weight) in found.iter(text + " "):
            start = end - length
            known = best.get(start, 0.0)
            best[start] = -1.0 if weight < 0 or known < 0 else max(known, weight)
    return {k: w for k, w in best.items() if w > 0}


def _features(found: ahocorasick.Automaton, rows: list[str]) -> np.ndarray:
    """The weight found in each text, by itself and by length, both on a logarithmic scale."""
    out = np.zeros((len(rows), 2))
    for i, row in enumerate(rows):
        text = folded(row)
        total = sum(_matches(found, text).values())
        out[i] = total, 1000 * total / (len(text) + 200)
    return np.log1p(out)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from ``labels`` (``doc_id``, ``toxic``), of which a bounded sample by hash is used.

    Labels without an id or a class are ignored, and an id labelled twice counts as toxic if one label says so.
    Without any labels, or with one class only, the lexicon is empty and every score the same.
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = spark.createDataFrame(chosen.toPandas(), chosen.schema)  # at most sample_rows pairs of integers
    sample = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic").persist()
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        sample.unpersist()
        return Lexicon({}, set())
    odds = (F.col("toxic") + 0.5) / (n[1] + 1) / ((F.col("clean") + 0.5) / (n[0] + 1))
    rows = _counted(sample, _terms).withColumn("odds", odds).where(
        (F.col("toxic") >= LEAST_DOCS) & (F.col("odds") >= LEAST_ODDS)).orderBy(F.desc("toxic"), "term").limit(TERMS).collect()
    weights = {r.term: float(np.log(r.odds)) for r in rows}
    # a longer beginning adds nothing where a shorter one is as telling
    terms = {t: w for t, w in weights.items() if not any(weights.get(t[:k], -1) >= w for k in range(SHORTEST, len(t)))}
    bare = Lexicon(terms, set())

    def phrases(text: str) -> set[str]:
        text = folded(text)
        return {" ".join(text[at + 1:at + 100].split()[:k]) for at in _matches(_automaton(bare), text) for k in (1, 2)}

    kept = _counted(sample, phrases).withColumn("odds", odds).where(
        (F.col("clean") >= LEAST_DOCS) & (F.col("odds") < 1)).orderBy(F.desc("clean"), "term").limit(TERMS).collect()
    lexicon = Lexicon(terms, {r.term for r in kept})

    def measure(batch: pa.RecordBatch) -> list:
        return [pa.array(x) for x in _features(_automaton(lexicon), texts(batch.column("text"))).T]

    found = with_columns(sample, "text", measure, "total double, density double").select("total", "density", "toxic").toPandas()
    sample.unpersist()
    lexicon.beta = fit_logistic(found[["total", "density"]].to_numpy(), found["toxic"].to_numpy())
    return lexicon


_built: dict[int, tuple[Lexicon, ahocorasick.Automaton]] = {}


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """The lexicon's automaton, built once in each Python worker."""
    if id(lexicon) not in _built:
        _built.clear()
        _built[id(lexicon)] = lexicon, lexicon.automaton()
    return _built[id(lexicon)][1]


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document.  Null and empty texts score like one in which nothing is found."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batch: pa.RecordBatch) -> list:
        model = shared.value
        if model.beta is None:
            return [pa.array(np.zeros(batch.num_rows))]
        return [pa.array(predict_logistic(model.beta, _features(_automaton(model), texts(batch.column(text)))))]

    return with_columns(docs, text, compute, "score double")


HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; ``held_out`` marks the others' documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(f"not {HELD_OUT}")
    return score(docs, learn(docs, labels)).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
