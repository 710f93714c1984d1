"""Text operators against brute force, round trips and planted cases, on small invented rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimkit.llm import bpe, decontamination, phrases, pseudonyms, quality, repeats, simhash, toxicity, warc

WORDS = "amber birch cedar delta ember fjord grove heath islet knoll larch maple north ocean prairie quartz ridge slope".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", "ed"]) + pick.choice(["", "", "", "."]) for _ in range(n))


ODD = [(90, None), (91, ""), (92, " \n "), (93, "é́ ΑΣ 日本 <|endoftext|> it's 12½ a\x1cb"), (None, prose(1, 30)), (94, "x" * 5000)]


def test_bpe_matches_the_tokenizers_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [*ODD, (1, prose(2, 300)), (1, prose(2, 300))]
    found = bpe.decode(bpe.encode(texts(rows), path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_decontamination_marks_whole_shared_spans(texts, spark, block_bytes):
    items = spark.createDataFrame([(7, prose(5, 25)), (8, "Only four words here"), (9, None), (10, "")], "item_id long, text string")
    words = prose(5, 25).split()
    rows = [*ODD, (1, prose(6, 40) + " " + " ".join(words[3:14]).upper() + " " + prose(7, 9)), (2, " ".join(words[:9])), (3, "so only four words, here!")]
    found = {r.doc_id: r for r in decontamination.mark_contamination(texts(rows), items, block_bytes=block_bytes).collect()}
    assert found[1].hit_words == list(range(40, 51)) and found[1]["items"] == ["7"]
    assert found[2].hit_words == [] and found[3].hit_words == [1, 2, 3, 4] and found[3]["items"] == ["8"]
    assert found[90].n_words == found[91].n_words == 0


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_decontamination_matches_all_windows(texts, spark, block_bytes):
    pick = random.Random(12)
    kinds = [f"k{i}" for i in range(3)]
    items = [(i % 9 or None, " ".join(pick.choices(kinds, k=pick.choice([0, 3, 6, 7, 11, 14])))) for i in range(12)]
    docs = [(i, " ".join(pick.choices(kinds, k=pick.choice([0, 2, 9, 60])))) for i in range(40)]
    docs += [(50 + i, f"k0 {text} k1") for i, (_, text) in enumerate(items)] + [(90, None), (3, docs[3][1])]
    benchmark = spark.createDataFrame([*items, items[1], (99, None)], "item_id long, text string")
    found = decontamination.mark_contamination(texts(docs), benchmark, span_words=7, gram_words=3, block_bytes=block_bytes)
    expected = []
    for doc_id, text in docs:
        own, hit, ids = (text or "").split(), set(), set()
        for item_id, item in items:
            item = item.split()
            n = min(7, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == item[i:i + n]:
                        hit |= set(range(j, j + n))
                        ids |= {str(item_id)} - {"None"}
        expected.append((doc_id, len(own), sorted(hit), sorted(ids)))
    rows = [(r.doc_id, r.n_words, r.hit_words, r["items"]) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_common_bytes_are_tallied():
    pick = random.Random(1)
    pairs = [sum(pick.choice([0, 0, 1, 128, 255, pick.randrange(256)]) << 8 * i for i in range(8)) for _ in range(500)]
    assert simhash.common_bytes(np.array(pairs, np.uint64)).tolist() == [p.to_bytes(8).count(0) for p in pairs]


def test_near_duplicates_match_all_pairs(texts):
    rows = [*ODD, *((i, prose(i % 12, 200) + (" more" if i > 20 else "")) for i in range(36))]
    found = simhash.near_duplicates(texts(rows)).collect()
    prints = [(r.doc_id, r.simhash & (1 << 64) - 1) for r in found]
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j, (_, q) in enumerate(prints) if (p ^ q).bit_count() <= 4) for _, p in prints]
    groups = {}
    for (i, _), r in zip(prints, root):
        groups.setdefault(r, []).append(i)
    for row, r in zip(found, root):
        assert row.component_id == min((i for i in groups[r] if i is not None), default=None)


def test_near_duplicates_are_dropped_by_text_not_by_id(texts):
    rows = [(None, prose(i, 200)) for i in range(5)] + [(7, prose(i, 200)) for i in range(4, 9)] + [(7, prose(8, 200)), (9, prose(8, 200))]
    found = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(texts(rows)).collect()]
    assert sorted(found, key=str) == sorted([(None if i < 4 else 7, prose(i, 200)) for i in range(9)], key=str)


def test_toxicity_learns_a_lexicon(texts, spark):
    rows = [(i, prose(i, 40) + (" you grubworm" if i % 4 == 0 else "")) for i in range(200)]  # an invented insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(texts(rows), labels)
    tests = [*ODD, (300, prose(300, 40) + " GRUBW0RMS!"), (301, prose(301, 40)), *rows[160:]]
    found = {r.doc_id: r.score >= 0.5 for r in toxicity.score(texts(tests), lexicon).collect()}
    assert found[300] and not found[301] and not found[90] and all(found[i] == (i % 4 == 0) for i in range(160, 200))
    empty = toxicity.learn(texts(rows), labels.where("false"))
    assert {r.score for r in toxicity.score(texts(tests), empty).collect()} == {0.0}


@pytest.mark.parametrize("crowd", [1 << 16, 4])
def test_repeats_match_all_windows(texts, crowd):
    pick = random.Random(4)
    rows = [(i, "".join(pick.choice("ab") for _ in range(pick.choice([0, 5, 40, 200])))) for i in range(60)]
    rows += [(200, "a" * 300), (201, "xyz" * 40), (202, None), (None, "xyz" * 40), (5, "abé" * 20)]
    data = [(t or "").encode() for _, t in rows]
    windows = Counter(d[i:i + 20] for d in data for i in range(len(d) - 19))
    found = {bytes(r.key): r.kept for r in repeats.remove_repeats(texts(rows), length=20, anchor=6, crowd=crowd).collect()}
    for d in data:
        gone = {j for i in range(len(d) - 19) if windows[d[i:i + 20]] > 1 for j in range(i, i + 20)}
        assert found[hashlib.md5(d).digest()] == bytes(c for j, c in enumerate(d) if j not in gone)


def test_passages_repeat_from_400_bytes_on(texts):
    short, long = prose(70, 200)[:399], prose(71, 200)[:400]
    rows = [(i, f"{'abc'[i]}{short}{'xyz'[i]}{long}{'uvw'[i]}") for i in range(3)]
    found = {bytes(r.key): bytes(r.kept) for r in repeats.remove_repeats(texts(rows)).collect()}
    for i, text in rows:
        assert found[hashlib.md5(text.encode()).digest()] == f"{'abc'[i]}{short}{'xyz'[i]}{'uvw'[i]}".encode()


def edits(a, b):
    """The least number of insertions, deletions and replacements, from the full table of prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_archives_round_trip_and_reject_damage(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", prose(i % 40, 80)) for i in range(90)] + [(99, None, None)],
                                  "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{tmp_path}/archive")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/archive").collect()}
    assert len(found) == 91 and found[99].payload_bytes == 0
    for i in range(90):
        digest = base64.b32encode(hashlib.sha1(prose(i % 40, 80).encode()).digest()).decode()
        assert found[i].payload_digest == digest and found[i].refers_to == (i % 40 if i >= 40 else None)
    record = warc.write_record(1, None, b"abc", warc.payload_digest(b"abc"), None)
    assert warc.read_record(record)["payload"] == b"abc"
    with pytest.raises(warc.ArchiveError):
        warc.read_record(record[:-5] + record[-4:])


def test_equal_pages_are_spread_over_archives(spark, tmp_path):
    page = prose(1, 200)
    rows = [*((i, None, page) for i in range(300)), (5, None, page), (None, None, page), (400, "http://a.example", "<p> " * 50000), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archive", archive_bytes=100_000)
    assert len(list((tmp_path / "archive").glob("part-*"))) >= 5
    found = warc.read_archives(spark, f"{tmp_path}/archive").collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    expected = Counter((i, len((html or "").encode()), digest(html), 0 if html == page and i != 0 else None) for i, _, html in rows)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    warc.write_archives(pages.where("false"), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_phrases_are_stable_and_follow_ids(texts):
    rows = [(i, prose(i, 300)) for i in range(20)] + [(50, prose(3, 300)), (51, None), (52, "a")]
    found = {r.doc_id: r for r in phrases.compare_with_next(texts(rows)).collect()}
    assert len(found) == len(rows) and found[50].fingerprint == found[3].fingerprint
    ordered = sorted(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert i >= 19 or found[i].near_edited > 0.3 > found[i].near_next


def test_pseudonyms_keep_format_and_links(texts):
    # personal data made up for this test
    private = "ann.7@mail.example 4111111111111111 10.20.30.40 1999-12-31 +1 (212) 555-0187"
    rows = [*ODD, (1, f"a {private} b"), (2, f"{private}"), (3, "order 4111111111111112 of 1999-13-31")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymise(texts(rows), b"key").collect()}
    assert found[1].text == f"a {found[2].text} b" and found[3].text == rows[-1][1] and found[90].text is None
    assert found[1].private_kinds == ["email", "card", "address", "date", "phone"]
    assert not any(v in found[1].text for v in private.split()[:4])
    for start, end, kind in pseudonyms.private_values(private):
        value = pseudonyms.pseudonym(private[start:end], kind, b"key")
        assert re.sub(r"\d+", "0", value) == re.sub(r"\d+", "0", private[start:end]) or kind == "email"
        assert pseudonyms.pseudonym(value, kind, b"key", back=True) == private[start:end]


def test_pseudonym_key_comes_from_the_setting(spark, texts, tmp_path):
    texts([(1, "from 10.20.30.40 on 1999-12-31")]).write.parquet(f"{tmp_path}/documents.parquet")  # made up for this test
    with pytest.warns(UserWarning, match="not set"):
        open_key = pseudonyms.documents_with_pseudonyms(spark, str(tmp_path)).first().text
    spark.conf.set(pseudonyms.KEY_SETTING, "a key")
    try:
        found = pseudonyms.documents_with_pseudonyms(spark, str(tmp_path)).first().text
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)
    assert found == pseudonyms.documents_with_pseudonyms(spark, str(tmp_path), b"a key").first().text != open_key


def test_quality_on_held_out_rows(spark):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).replace(" ", " | ") + " ###", "en", None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(250)], "doc_id long, quality int")
    found = {r.doc_id: r.score >= 0.5 for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert sum(found[i] == (i % 3 > 0) for i in range(250, 400)) >= 147
    assert quality.train(docs, labels.where("false")) is None


def test_quality_ignores_columns_of_other_meaning(spark):
    rows = [(i, prose(i, 30) if i % 2 else "### | " * 20, "en", "a", "good") for i in range(60)]
    rows += [(7, rows[7][1], "en", "a", "good"), (900, "word | " * 40000, None, None, None), (901, "", "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = quality.score(docs, model).collect()
    assert len(scored) == 63 and all(0 <= r.score <= 1 for r in scored) and scored[0].quality == "good"
    assert quality.train(docs.where("false"), labels) is None and quality.score(docs.where("false"), model).count() == 0


def test_every_unlabelled_document_takes_part(spark, monkeypatch):
    rows = [(i, prose(i % 50, 9) + (" | #" if i % 2 else ""), "en", None) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(200, None)], "doc_id long, quality int")
    seen = []

    def co_train(views, known, pool):
        sure = tuple(np.r_[np.zeros(n), 9.0] for n in (quality.CONTENT, quality.METADATA))  # sure of every document
        seen.append(pool(sure))

    monkeypatch.setattr(quality, "co_train", co_train)
    quality.train(docs, labels)
    size = 1 + quality.CONTENT + 1 + (quality.CONTENT + 1) ** 2
    assert seen[0][size] == seen[0][2 * size + len(seen[0][2 * size:]) // 2] == 8900
