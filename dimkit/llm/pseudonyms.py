"""Pseudonyms for personal data that keep its format.

Numbers, dates and addresses that pass the checks of their kind are replaced by
others that pass them too.  A keyed Feistel network permutes all values of a
format, so equal values get equal pseudonyms in every document, different
values different ones, and the holder of the key can turn them back.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable
from datetime import date
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.batches import texts, with_columns

#: Setting that holds the key, of up to 64 bytes; Spark hides settings called secret from its logs.
KEY_SETTING = "spark.dimkit.pseudonym.secret"
ROUNDS = 8
#: Values that each Python worker keeps with their pseudonyms.
CACHED_VALUES = 100_000


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``back`` inverts it.

    A balanced Feistel network permutes the next power of four; numbers beyond ``size`` are permuted again.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            r = ROUNDS - 1 - i if back else i
            known = left if back else right
            mixed = blake2b(f"{kind}:{size}:{r}:{known}".encode(), key=key, digest_size=half // 8 + 1)
            mixed = int.from_bytes(mixed.digest()) & mask
            left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
        value = left << half | right
        if value < size:
            return value


def luhn(digits: str) -> bool:
    """Whether the check digit of a card or account number is right."""
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


class Kind(NamedTuple):
    """A format: where its values stand, which are valid, and how many there are."""

    name: str
    pattern: str
    valid: Callable[[str], bool] = lambda value: True
    keeps: str = r"$^"  # what a pseudonym has in common with its value


_DIGIT, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _address(value: str) -> bool:
    return all(int(x) < 256 and str(int(x)) == x for x in value.split("."))


def _day(value: str) -> date | None:
    parts = [int(x) for x in re.findall(r"\d+", value)]
    year, month, day = parts if value[4] in "-/" else (parts[2], *((parts[1], parts[0]) if "." in value else parts[:2]))
    try:
        return date(year, month, day) if FIRST_DAY.year <= year <= LAST_DAY.year else None
    except ValueError:
        return None


FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

KINDS = [
    Kind("email", r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", keeps=r"@.*"),
    Kind("key", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"),
    Kind("address", r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", _address),
    Kind("date", r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-])", lambda v: _day(v) is not None),
    Kind("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", keeps=r"^\+\d+"),
    Kind("security_number", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", lambda v: v[:3] not in ("000", "666") and v[0] != "9" and v[4:6] != "00" and v[7:] != "0000"),
    Kind("card", r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])", lambda v: luhn(_digits(v)) and len(set(_digits(v))) > 1),
]
_ANY = re.compile("|".join(f"(?P<{k.name}>{k.pattern})" for k in KINDS if k.name != "email"))
_EMAIL = re.compile(f"(?P<email>{KINDS[0].pattern})")
_NUMBER = re.compile(r"\d\d")
_BY_NAME = {k.name: k for k in KINDS}


def pseudonym(value: str, kind: str, key: bytes, back: bool = False) -> str:
    """The valid value of the same format that stands for ``value``, or with ``back`` the one it stands for."""
    if kind == "date":
        days = (LAST_DAY - FIRST_DAY).days + 1
        day = date.fromordinal(FIRST_DAY.toordinal() + permuted((_day(value) - FIRST_DAY).days, days, key, kind, back))
        form = "%Y-%m-%d" if value[4] == "-" else "%Y/%m/%d" if value[4] == "/" else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
        return day.strftime(form)
    if kind == "address":
        number = int.from_bytes(bytes(map(int, value.split("."))))
        return ".".join(map(str, permuted(number, 1 << 32, key, kind, back).to_bytes(4)))
    own = _BY_NAME[kind]
    fixed = {i for m in re.finditer(own.keeps, value) for i in range(*m.span())}
    hexadecimal = [_DIGIT + (_LOWER[:6] if value == value.lower() else _UPPER[:6])]
    sets = hexadecimal if kind == "key" else [_DIGIT, _LOWER, _UPPER]
    free = [(i, s) for i, c in enumerate(value) if i not in fixed for s in sets if c in s]
    shape = re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value))) if kind != "key" else kind
    size = 1
    for _, s in free:
        size *= len(s)
    out = list(value)
    while True:
        number = 0
        for i, s in free:
            number = number * len(s) + s.index(out[i])
        number = permuted(number, size, key, f"{kind}:{shape}", back) if size > 1 else number
        for i, s in reversed(free):
            number, at = divmod(number, len(s))
            out[i] = s[at]
        if own.valid("".join(out)):
            return "".join(out)


def private_values(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each valid value in ``text``."""
    found = [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
    taken = [*found]
    if _NUMBER.search(text):
        for m in _ANY.finditer(text):
            if _BY_NAME[m.lastgroup].valid(m.group()) and not any(a < m.end() and m.start() < b for a, b, _ in taken):
                found.append((m.start(), m.end(), m.lastgroup))
    return sorted(found)


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``private_kinds``, the kind of each replaced value in order.

    A null text stays null.  Texts without personal data are returned as they are.
    """
    known: dict[tuple[str, str], str] = {}

    def compute(batch: pa.RecordBatch) -> list:
        out, kinds = [], []
        for row, value in zip(texts(batch.column(text)), batch.column(text).is_null().to_pylist()):
            found = private_values(row)
            parts, at = [], 0
            for start, end, kind in found:
                name = row[start:end], kind
                if name not in known:
                    if len(known) >= CACHED_VALUES:
                        known.clear()
                    known[name] = pseudonym(*name, key)
                parts += [row[at:start], known[name]]
                at = end
            out.append(None if value else "".join([*parts, row[at:]]))
            kinds.append([k for _, _, k in found])
        return [pa.array(out, pa.string()), pa.array(kinds, pa.list_(pa.string()))]

    columns = docs.columns
    return with_columns(docs, text, compute, f"`{text}` string, private_kinds array<string>").select(
        *columns, *(["private_kinds"] if "private_kinds" not in columns else []))


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced, the number of values replaced and their kinds.

    The key is taken from the setting ``spark.dimkit.pseudonym.secret`` unless given.  Without either, a key that anyone
    can read here is used, with a warning: it serves trials only, since whoever knows the key can undo the pseudonyms.
    """
    if key is None:
        setting = spark.conf.get(KEY_SETTING, None)
        if not setting:
            warnings.warn(f"{KEY_SETTING} is not set: these pseudonyms can be undone by anyone", stacklevel=2)
        key = (setting or "replace this key in production").encode()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key).select(
        "doc_id", "text", F.size("private_kinds").alias("n_private"), F.array_sort(F.array_distinct("private_kinds")).alias("private_kinds"))
