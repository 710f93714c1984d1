"""Stretches of a text that repeat themselves word by word, such as looping output of a program.

Each text's words are recompressed into a grammar: in turn, blocks of one
repeated symbol and then frequent kinds of neighbouring pairs become symbols of
their own, until a single one is left.  Equal stretches get equal symbols in
the middle wherever they lie, so two positions are compared by climbing while
their symbols agree and descending to where they part.  For every period, such
comparisons from a grid of positions find the exact ends of all runs.
"""

from __future__ import annotations

from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.llm.batches import lists, with_columns
from dimkit.llm.hashing import mixed

#: Words that a run has at least.
LEAST_WORDS = 12
#: Pairs of positions that are compared together.
COMPARED = 1 << 19


class Level(NamedTuple):
    """One round of the grammar: its symbols, and how the next round groups them."""

    symbols: np.ndarray
    #: The group of each symbol, and where each group starts, plus the end.
    group: np.ndarray
    starts: np.ndarray
    #: Whether groups are blocks of one symbol, else they are pairs or single symbols.
    blocks: bool


def _openers(symbols: np.ndarray, ends: int, names: int, turn: int) -> np.ndarray:
    """Which of ``symbols`` may open a pair; the others may close one.  Most pairs of neighbours should qualify.

    Starts from coins and moves each symbol once to the side where more of its neighbours suit it.  The choice
    depends on the symbol alone, so equal stretches are paired alike.
    """
    coins = mixed(symbols.astype(np.uint64) * np.uint64(2) + np.uint64(turn << 32)) & np.uint64(1) == 1
    inner = symbols >= ends
    inner = inner[:-1] & inner[1:]
    gain = np.bincount(symbols[:-1][inner & ~coins[1:]], minlength=names) - np.bincount(symbols[1:][inner & coins[:-1]], minlength=names)
    gain = gain[symbols]
    return np.where(gain == 0, coins, gain > 0)


def grammar(symbols: np.ndarray, ends: int) -> list[Level]:
    """The rounds that reduce each text to one symbol.

    Numbers below ``ends`` mark the ends of texts: each occurs once, one stands at either end of ``symbols`` and one
    between two texts.  They stay as they are.
    """
    levels, names = [], int(symbols.max()) + 1
    while len(symbols) > 2 * ends - 1:
        fresh = np.r_[True, symbols[1:] != symbols[:-1]]
        if blocks := not fresh.all():
            starts = np.flatnonzero(fresh)
            size = np.diff(np.r_[starts, len(symbols)])
            grouped = size > 1
            key = symbols[starts] * (len(symbols) + 1) + size
        else:
            if names > 4 * len(symbols):  # names matter within a round only
                found, symbols = np.unique(symbols, return_inverse=True)
                names = len(found)
            opens = _openers(symbols, ends, names, len(levels))
            opens[symbols < ends] = False
            pair = opens[:-1] & ~opens[1:] & (symbols[1:] >= ends)
            starts = np.flatnonzero(np.r_[True, ~pair])
            grouped = np.r_[pair, False][starts]
            key = symbols[starts] * names + symbols[np.minimum(starts + 1, len(symbols) - 1)]
        group = np.zeros(len(symbols), np.int64)
        group[starts[1:]] = 1
        levels.append(Level(symbols, np.cumsum(group), np.r_[starts, len(symbols)], blocks))
        symbols = symbols[starts]
        found, at = np.unique(key[grouped], return_inverse=True)
        symbols[grouped] = names + at
        names += len(found)
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols agree from positions ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1).

    ``a`` and ``b`` lie in the same text, and never at the same place.
    """
    outer = int(step < 0)  # a group is entered at its first symbol going forwards, at its last going backwards
    i, j = a.copy(), b.copy()

    def entered(level: Level, at: np.ndarray) -> np.ndarray:
        return level.starts[level.group[at] + outer] - outer == at

    def agreed(level: Level, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Symbols to pass where the ones at ``i`` and ``j`` agree, though their groups may not."""
        if not level.blocks:
            return np.ones(len(i), np.int64)
        return np.minimum(*(np.abs(level.starts[level.group[x] + 1 - outer] - outer - x) for x in (i, j)))

    parted, left = np.zeros(len(i), np.int64), np.arange(len(i))
    for depth, level in enumerate(levels):
        same = level.symbols[i[left]] == level.symbols[j[left]]
        parted[left[~same]] = depth
        left = left[same]
        if not len(left):
            break
        x, y = i[left], j[left]
        inside = np.flatnonzero(~(entered(level, x) & entered(level, y)))
        far = step * agreed(level, x[inside], y[inside])
        x[inside] += far
        y[inside] += far
        i[left], j[left] = x, y
        up = entered(level, x) & entered(level, y)
        parted[left[~up]] = depth  # blocks of different length: what follows them differs
        left, x, y = left[up], x[up], y[up]
        i[left], j[left] = level.group[x], level.group[y]
    for depth in range(int(parted.max(initial=0)) - 1, -1, -1):
        level, down = levels[depth], np.flatnonzero(parted > depth)
        x, y = (level.starts[k[down] + outer] - outer for k in (i, j))
        same = np.flatnonzero(level.symbols[x] == level.symbols[y])
        far = step * agreed(level, x[same], y[same])
        x[same] += far
        y[same] += far
        i[down], j[down] = x, y
    return np.abs(i - a)


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All runs of texts given as word numbers: the text of each, and its start, length and period.

    A run is a stretch of at least ``least`` words and two periods that no neighbouring word extends; its period is the
    smallest one.  They are sorted by text, start and period.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= max(least, 2)]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    ends = len(order) + 1
    symbols = np.concatenate([np.zeros(1, np.int64), *chain.from_iterable((texts[t] + ends, [k]) for k, t in enumerate(order, 1))])
    starts = np.cumsum(np.r_[1, sizes[order] + 1])  # one past the end mark before each text
    levels = grammar(symbols, ends)
    found, held, n = [np.zeros((0, 3), np.int64)], [], 0

    def compare():
        at = np.concatenate([a for a, _ in held])
        period = np.repeat([p for _, p in held], [len(a) for a, _ in held])
        inside = np.searchsorted(starts, at, "right") == np.searchsorted(starts, at + period, "right")
        at, period = at[inside], period[inside]
        after = agreement(levels, at, at + period, 1)
        before = agreement(levels, at, at + period, -1) - 1
        whole = after + before + period
        run = whole >= np.maximum(least, 2 * period)
        found.append(np.unique(np.c_[at - before, whole, period][run], axis=0))

    periods = np.arange(1, int(sizes[order[0]]) // 2 + 1)
    long_enough = starts[np.searchsorted(-sizes[order], -2 * periods, "right")]  # where texts of two periods end
    for period, end in zip(periods.tolist(), long_enough.tolist()):
        # words a period apart agree over at least this many places of a run, so one of them is on the grid
        grid = max(period, least - period)
        at = (symbols[:end - period:grid] == symbols[period:end:grid]).nonzero()[0]
        if len(at):
            held.append((at * grid, period))
            n += len(at)
            if n >= COMPARED:
                compare()
                held, n = [], 0
    if held:
        compare()
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]  # multiples of a period find the same run
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs[:, 0] -= starts[text]
    text = order[text]
    by_text = np.lexsort((runs[:, 2], runs[:, 0], text))
    return text[by_text], runs[by_text]


def mark_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs``, the periodic stretches of each text, and ``collapsed``, the text with one period of each.

    Words are what lies between ASCII white space, numbered from 0.  A run gives its ``start``, ``length`` and smallest
    ``period`` in words; runs are sorted by start and period.  ``collapsed`` leaves out every word that some run
    contains after its first period, and joins the rest by blanks.  Null and empty texts have no runs and collapse to
    an empty text.
    """

    def compute(batch: pa.RecordBatch) -> list:
        words = [(t or b"").split() for t in batch.column(text).cast(pa.binary()).to_pylist()]
        sizes = np.array([len(w) for w in words], np.int64)
        numbers = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        row, runs = find_runs(np.split(numbers, np.cumsum(sizes)[:-1]), least_words)
        cuts = np.searchsorted(row, np.arange(len(words) + 1)).tolist()
        out = []
        for own, a, b in zip(words, cuts, cuts[1:]):
            if a < b:
                change = [0] * (len(own) + 1)
                for start, length, period in runs[a:b].tolist():
                    change[start + period] += 1
                    change[start + length] -= 1
                own = [w for w, inside in zip(own, accumulate(change)) if not inside]
            out.append(b" ".join(own))
        parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        return [lists(parts, np.diff(cuts)), pa.array(out, pa.binary()).cast(pa.string())]

    return with_columns(docs, text, compute, "runs array<struct<start long, length long, period long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``) the number of its runs, its longest run, and digests of all runs and of
    the collapsed text.

    Of equally long runs the first one counts, then that with the smallest period.  Without runs its columns are null.
    """
    marked = mark_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("back"), (-r.period).alias("low"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period")))), "\n")
    marked = marked.withColumn("longest", longest)
    return marked.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.low")).alias("period"), F.expr("1000 * longest.length div -longest.low").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
