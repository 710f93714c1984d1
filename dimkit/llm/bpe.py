"""Byte-pair encoding and decoding of text columns with a published word-end BPE vocabulary.

Each word has a segment tree over the ranks of its adjacent pairs: the root
names the leftmost pair of lowest rank, and a merge updates three leaves, so a
word of n symbols takes O(n log n) however long it is.  The trees of all new
words of a slice are kept in one array and take their next merges together.
Words seen before are looked up by their hashes in a table of bounded size.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.batches import lists, texts, with_columns
from dimkit.llm.hashing import Substrings

_NONE = 1 << 62
#: Tokens kept with their ids by each Python worker, about.
CACHED_WORDS = 1_000_000
#: Leaves of the segment trees that are merged together.
TREE_LEAVES = 1 << 18


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


# Kinds of bytes: white space, letters (a-z and those of two bytes from U+00DF to U+017F), digits, signs, anything else.
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5]] = _LETTER
_KIND[list(b"0123456789")] = _DIGIT
_KIND[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = _SIGN
_SIMPLE = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4\xc5].)+|[0-9]|[!-&(-/:-@\[-`{-~]+").fullmatch


def _tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens start and end in lower-case UTF-8 text: runs of letters or signs, and single digits.

    A stretch between blanks that holds anything else, such as an apostrophe, is one token, to be split by the pattern.
    """
    kind = _KIND[data]
    kind[:-1][(data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))] = _OTHER  # multiplication and division signs
    space = kind == _SPACE
    fresh = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)]
    if (other := np.flatnonzero(kind == _OTHER)).size:
        blanks = np.flatnonzero(space)  # the text ends with one
        at = np.unique(np.searchsorted(blanks, other))
        begin = np.where(at > 0, blanks[at - 1] + 1, 0)
        fresh[_ranges(begin, blanks[at] - begin)] = False
        fresh[begin] = True
    starts = np.flatnonzero(fresh & ~space)
    cuts = np.flatnonzero(fresh | space)
    return starts, cuts[np.searchsorted(cuts, starts) + 1]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of ranges, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class WordBpe:
    """Encoder and decoder for a vocabulary in the tokenizers library's JSON format."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or spec["decoder"] or spec["post_processor"] or not model["end_of_word_suffix"]:
            raise ValueError("expected a BPE vocabulary with a word-end suffix and no decoder")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens = np.full(max([*ids.values(), *self.special.values()]) + 1, "", object)
        for token, i in (ids | self.special).items():
            self._tokens[i] = token
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pattern = regex.compile(pattern.replace(r"^\s", r"^\p{White_Space}"))
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        end = model["end_of_word_suffix"]
        self._inner = np.array([ids[s] for s in byte_symbols()])
        self._last = np.array([ids[s + end] for s in byte_symbols()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] * len(self._tokens) + ids[b] for a, b in merges])
        self._rank = np.argsort(pairs)
        self._pairs = pairs[self._rank]
        self._merged = np.array([ids[a + b] for a, b in merges])
        # the ids of known tokens, end to end in the order of the tokens' hashes
        self._hashes, self._ids, self._starts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or _NONE.  A negative id pairs with nothing."""
        pairs = np.where((left < 0) | (right < 0), -1, left * len(self._tokens) + right)
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._rank[at], _NONE)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """The ids of words that have at most n bytes, for n the next power of two, as 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        depth = max(1, int(sizes.max() - 1).bit_length())
        m, n = len(words), 1 << depth
        symbols = np.frombuffer(b"".join(words), np.uint8)
        row = np.repeat(np.arange(m), sizes)
        ids = np.full((m, n + 1), -1)  # the last column stands for what lies beyond either end
        ids[row, np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = self._inner[symbols]
        ids[np.arange(m), sizes - 1] = self._last[symbols[np.cumsum(sizes) - 1]]
        after = np.tile(np.arange(1, n + 2), (m, 1))
        before = np.tile(np.r_[n, np.arange(n)], (m, 1))
        tree = np.full((m, 2 * n), _NONE)  # leaf n + i: rank and position of the pair that starts at i
        ranks = self._ranks(ids[:, :n], ids[:, 1:])
        tree[:, n:] = np.where(ranks == _NONE, _NONE, (ranks << depth) + np.arange(n))
        for k in range(n - 1, 0, -1):
            np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            best = tree[row, 1]
            i = best & (n - 1)
            j, left = after[row, i], before[row, i]
            right = after[row, j]
            new = ids[row, i] = self._merged[best >> depth]
            ids[row, j] = -1
            after[row, i], before[row, right] = right, i
            own, previous = self._ranks(new, ids[row, right]), self._ranks(ids[row, left], new)
            left = np.where(left == n, j, left)  # without a left neighbour, leaf j is cleared twice
            at = np.stack([i, j, left])
            rank = np.stack([own, np.full(len(row), _NONE), previous])
            tree[row, at + n] = np.where(rank == _NONE, _NONE, (rank << depth) + at)
            at += n
            for _ in range(depth):
                at >>= 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])
            row = row[tree[row, 1] != _NONE]
        kept = ids[:, :n] >= 0
        flat = ids[:, :n][kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, tokens: list[bytes], hashes: np.ndarray) -> None:
        """Add the ids of new tokens to the table, those of like length worked out together."""
        if len(self._hashes) > CACHED_WORDS:
            self._hashes, self._ids = self._hashes[:0], self._ids[:0]
            self._starts = self._starts[:1]
        parts = [(t,) if _SIMPLE(t) else [w.encode() for w in self._pattern.findall(t.decode())] for t in tokens]
        by_depth, found = defaultdict(list), {}
        for word in set().union(*parts):
            by_depth[max(0, len(word) - 1).bit_length()].append(word)
        for depth, same in by_depth.items():
            step = max(1, TREE_LEAVES >> depth)
            for i in range(0, len(same), step):
                found.update(zip(same[i:i + step], self.merged(same[i:i + step])))
        ids = [b"".join(map(found.__getitem__, own)) for own in parts]
        order = np.argsort(np.concatenate([self._hashes, hashes]))
        sizes = np.r_[np.diff(self._starts), np.fromiter(map(len, ids), np.int64, len(ids)) // 4]
        pool, starts = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.int32)]), np.cumsum(sizes) - sizes
        self._hashes = np.concatenate([self._hashes, hashes])[order]
        self._ids = pool[_ranges(starts[order], sizes[order])]
        self._starts = np.r_[0, np.cumsum(sizes[order])]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts without special tokens.  Equal tokens are looked up once, by their hashes."""
        raw = [(t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ")).lower().encode() for t in texts]
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
        starts, ends = _tokens(data)
        hashes = Substrings(data)(starts, ends)
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.searchsorted(self._hashes, distinct)
        new = np.flatnonzero(np.r_[self._hashes, np.uint64(0)][known] != distinct)
        if len(new):
            if len(self._hashes) > CACHED_WORDS:  # the table starts anew, with all that these texts need
                new = np.arange(len(distinct))
            whole = data.tobytes()
            self._learn([whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], distinct[new])
            known = np.searchsorted(self._hashes, distinct)
        sizes = np.diff(self._starts)[known][at]
        ids = self._ids[_ranges(self._starts[known][at], sizes)]
        rows = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))  # tokens up to the end of each text
        return np.split(ids, np.r_[0, np.cumsum(sizes)][rows[:-1]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts."""
        out = self._plain([t if not any(s in t for s in self.special) else "" for t in texts]) if texts else []
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                parts = self._specials.split(text)
                own = self._plain(parts[::2])
                for k, special in enumerate(parts[1::2]):
                    own.insert(2 * k + 1, np.array([self.special[special]], np.int32))
                out[i] = np.concatenate(own)
        return out

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self._tokens[ids].tolist())


@lru_cache(maxsize=2)
def loaded(text: str) -> WordBpe:
    return WordBpe(text)


def shared_vocabulary(spark: SparkSession, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as f:  # a vocabulary file: a few MB
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``, the token ids of each whole text.  A null or empty text has none.

    Special tokens are recognised where a text spells them out; none are added.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)

    def compute(batch: pa.RecordBatch) -> list:
        model = loaded(shared.value)
        rows = model.encode(texts(batch.column(text)))
        return [lists(np.concatenate(rows), np.array([len(r) for r in rows]))]

    return with_columns(docs, text, compute, f"`{ids}` array<int>")


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``, the tokens that ``ids`` name, joined by blanks; word ends stay marked."""
    shared = shared_vocabulary(tokens.sparkSession, vocabulary)

    def compute(batch: pa.RecordBatch) -> list:
        model, column = loaded(shared.value), batch.column(ids)
        flat, ends = column.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
        return [pa.array([model.decode(x) for x in np.split(flat, ends[:-1])], pa.string())]

    return with_columns(tokens, ids, compute, f"`{decoded}` string")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the word-end vocabulary in ``$TOKENIZER_DIR``, decode the ids again, and
    return the number of tokens with digests of the ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = decode(encode(docs, vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
