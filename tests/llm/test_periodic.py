"""Periodic runs against a search of every period, on invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dimkit.llm import periodic


def every_run(words, least):
    """Start, length and period of all runs, by comparing every two words."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                smallest.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda run: (run[0], run[2]))


def looping(pick, kinds, size):
    words = [pick.randrange(kinds) for _ in range(size)]
    if size > 4 and pick.random() < 0.5:
        start = pick.randrange(size)
        period = pick.randint(1, (size - start) // 2 + 1)
        for i in range(start + period, size):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_all_runs_of_many_texts_are_found_together(least):
    pick = random.Random(least)
    for _ in range(60):
        texts = [looping(pick, pick.choice([1, 2, 3, 40]), pick.choice([0, 1, 12, 40, 150])) for _ in range(pick.randint(1, 10))]
        row, runs = periodic.find_runs([np.array(t, np.int64) for t in texts], least)
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[row == i].tolist()] == every_run(words, least)


def test_comparisons_in_small_portions_find_the_same(monkeypatch):
    words = [np.array(looping(random.Random(7), 2, 400))]
    whole = periodic.find_runs(words)[1].tolist()
    monkeypatch.setattr(periodic, "COMPARED", 10)
    assert periodic.find_runs(words)[1].tolist() == whole


def test_marked_runs_and_collapsed_texts(texts):
    chorus = "la di da " * 5
    rows = [(1, f"so {chorus}it ends"), (1, f"so {chorus}it ends"), (2, None), (3, ""), (None, " \n"), (4, "é " * 12), (5, "no repeats"),
            (6, "a b\x1cc " * 30000)]
    found = {}
    for row in periodic.mark_runs(texts(rows)).collect():
        found.setdefault(row.doc_id, []).append(([tuple(r) for r in row.runs], row.collapsed, row["items"]))
    assert found[1] == [([(1, 15, 3)], "so la di da it ends", "x")] * 2
    assert found[2] == found[3] == found[None] == [([], "", "x")]
    assert found[4] == [([(0, 12, 1)], "é", "x")] and found[5] == [([], "no repeats", "x")]
    assert found[6] == [([(0, 60000, 2)], "a b\x1cc", "x")]


def test_summary_names_the_longest_run(texts):
    rows = [(1, "x " * 12 + "y " + "u v w " * 5), (2, None)]
    one, none = sorted(periodic.run_summary(texts(rows)).collect())
    assert one[:6] == (1, 2, 13, 15, 3, 5000) and none[:6] == (2, 0, None, None, None, None)
    assert periodic.run_summary(texts(rows).where("false")).count() == 0
