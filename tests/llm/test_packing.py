"""Packing against exhaustive search on small cases, and the tokens of packed documents against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from dimkit.llm import packing


def fewest(sizes, capacity):
    """The fewest sequences that hold ``sizes``, by trying every place for each."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= sizes[i] and rooms[j] not in rooms[:j]:
                place(i + 1, [*rooms[:j], rooms[j] - sizes[i], *rooms[j + 1:]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    pick, tight = random.Random(3), 0
    for _ in range(150):
        sizes = sorted((pick.randint(1, 20) for _ in range(pick.randint(1, 8))), reverse=True)
        bound, optimum = packing.least_sequences(np.array(sizes), 20), fewest(sizes, 20)
        assert bound <= optimum <= packing.best_fit(np.array(sizes), 20)[2].size
        tight += bound == optimum
    assert tight > 130


def check(rows, capacity):
    """Sequences hold their rows without gaps and do not overflow; returns their number."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_partitions_exchange_documents(spark):
    pick = random.Random(5)
    sizes = [pick.randint(1, 100) for _ in range(900)] + [60] * 300
    items = spark.createDataFrame([(i % 7, n, "x") for i, n in enumerate(sizes)], "doc_id long, length int, open string").repartition(3)
    found = packing.pack(items, capacity=100, partition_rows=100).collect()
    assert sorted(r.length for r in found) == sorted(sizes) and {r.open for r in found} == {"x"}
    alone = check(packing.pack(items, capacity=100, partition_rows=10_000).collect(), 100)
    assert packing.least_sequences(np.array(sizes), 100) <= alone <= check(found, 100) <= 1.03 * alone


def test_odd_sizes_have_no_place(spark):
    items = spark.createDataFrame([(1, None), (2, 0), (3, 11), (4, 10), (None, 3), (4, 10)], "doc_id long, length long")
    found = packing.pack(items, capacity=10).collect()
    assert sorted(r.length for r in found if r.sequence_id is not None) == [3, 10, 10] and len(found) == 6
    assert packing.pack(items.where("false")).collect() == []


def test_pieces_hold_the_tokens_of_whole_documents(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(1, "the quick fox " * 40), (2, None), (3, ""), (None, "x" * 3000), (4, "same"), (4, "same")]
    found = packing.split_documents(texts(rows), path, capacity=16).collect()
    for doc_id, text in rows:
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in found if r.doc_id == doc_id)
        own = own[::2] if doc_id == 4 else own
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert own == [(i // 16, i, len(ids[i:i + 16]), np.array(ids[i:i + 16], "<u4").tobytes()) for i in range(0, len(ids), 16)]
    assert {r["items"] for r in found} == {"x"}
