"""PII: every detected entity is replaced by a made-up one of the same kind.

A surrogate is a keyed permutation of its original among all strings of the
same format: digits stay digits, vowels vowels, letters in their script, and given
names stay within their gender and script.  A permutation gives distinct
originals distinct surrogates and an original the same surrogate everywhere,
with no table of replacements to share between tasks.  It maps nothing to itself.
``shared_surrogates`` checks a corpus for collisions all the same.

Found are e-mail addresses, IPv4 and IPv6 addresses, phone numbers with a country or
area code, payment cards and bank accounts (IBAN) whose check digits are right,
social security numbers, passwords and keys that are named as such, and persons: names
after a title, full names that begin with a listed given name, and each part of such a
name wherever it stands later or earlier in the same text.

Case does not distinguish entities: the surrogate of an upper-case spelling is
the upper-case spelling of the surrogate.  A card may stand beside other
numbers, such as its expiry date, so parts of a row of numbers are tried too.
Null texts stay null; empty texts and texts without entities are unchanged; rows that
repeat are treated alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import shake_256
from ipaddress import IPv6Address
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.common import store
from adpulse.plans.tables import load

# Letters and digits that may stand for one another; see letters_like for all others.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
HEX = "0123456789abcdef"

# Given names by script and gender.
GIVEN_NAMES = (
    "james john robert michael william david richard thomas daniel matthew peter hans klaus jürgen pierre jean carlos josé miguel".split(),
    "mohammed ahmed omar ali mehmet mustafa rahul amit raj arjun vikram wei jun hiroshi kenji takashi minh piotr andrzej marek lars".split(),
    "fatima aisha layla ayşe fatma elif priya anjali sunita deepa kavita mei yuki sakura akiko linh agnieszka katarzyna ewa ingrid".split(),
    "mary patricia jennifer linda elizabeth barbara susan jessica sarah karen anna ursula sabine claire marie carmen lucía elena".split(),
    "александр дмитрий иван сергей николай михаил андрей алексей".split(),
    "анна мария елена ольга наталья татьяна ирина светлана".split(),
    "γιώργος δημήτρης κώστας νίκος".split(),
    "μαρία ελένη κατερίνα σοφία".split(),
)
NAME_LISTS = {name: names for names in GIVEN_NAMES for name in names}

_CAPITALISED = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
DIGIT = "0-9"
# Kind, a sign without which a text has no such entity, and a pattern: what stays, then the entity.
PATTERNS: tuple[tuple[str, str, re.Pattern], ...] = (
    ("secret", "", re.compile(
        r"(?i)\b((?:api[_-]?key|secret|token|password|passwd|access[_-]?key)\s*[=:]\s*[\"']?)([\w/+.-]{12,})")),
    ("email", "@", re.compile(r"(?<![\w.+-])()([\w+-]+(?:\.[\w+-]+)*@\w[\w-]*(?:\.\w[\w-]*)*\.[^\W\d_]{2,})")),
    ("ip", DIGIT, re.compile(r"(?<![\w.])()((?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)")),
    ("phone", DIGIT, re.compile(r"(?<![\w+])(\+\d{1,3}[ .-]?)(\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)")),
    ("phone", "0", re.compile(r"(?<![\w+.,/-])()(\(0\d{1,4}\)[ /-]?\d{3,}(?:[ -]?\d{2,})*|0\d{2,4}[ /-]\d{5,8})(?![\w-])")),
    ("phone", "-", re.compile(r"(?<![\w+.-])()(\(?\d{3}\)?[ .-]\d{3}-\d{4})(?![\w-])")),
    ("ipv6", ":", re.compile(r"(?<![\w:.])()((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4})(?![\w:])")),
    ("iban", DIGIT, re.compile(r"(?<!\w)()([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)(?!\w)")),
    ("card", DIGIT, re.compile(r"(?<![\w.-])()(\d(?:[ -]?\d){12,})(?![\w-])")),
    ("social", "-", re.compile(r"(?<![\w-])()(\d{3}-\d{2}-\d{4})(?![\w-])")),
    ("person", "", re.compile(
        rf"\b((?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Señora?|Г-н|Г-жа)\.? )({_CAPITALISED}(?: {_CAPITALISED})?)")),
    ("person", "", re.compile(
        rf"\b()((?:{'|'.join(n.capitalize() for n in NAME_LISTS)}) {_CAPITALISED})")),
)


@lru_cache(1 << 12)
def letters_like(ch: str) -> str:
    """What may stand for a lower-case character: its class, or else the like letters near it in Unicode."""
    for letters in CLASSES:
        if ch in letters:
            return letters
    kind = category(ch)
    if kind not in ("Ll", "Lo"):
        return ch
    near = map(chr, range(ord(ch) & ~255, (ord(ch) & ~255) + 256))
    return "".join(c for c in near if category(c) == kind and c.upper().lower() == c and not any(c in letters for letters in CLASSES)) or ch


def permute(key: bytes, label: str, number: int, size: int) -> int:
    """A keyed one-to-one mapping of the numbers below ``size``, none to itself.

    A Feistel network permutes the next even number of bits; walking along its
    cycle until the result is below ``size`` keeps the mapping one-to-one.  The
    number is put in this hidden order, and the next one there is its image.
    """
    if size < 2:
        return number
    half = ((size - 1).bit_length() + 1) // 2
    mask, width = (1 << half) - 1, half // 8 + 1

    def mixed(turn: int, part: int) -> int:
        noise = shake_256(b"%b|%b|%d|" % (key, label.encode(), turn) + part.to_bytes(width)).digest(width)
        return int.from_bytes(noise) & mask

    def there(number: int) -> int:
        while True:
            left, right = number >> half, number & mask
            for turn in range(6):
                left, right = right, left ^ mixed(turn, right)
            number = left << half | right
            if number < size:
                return number

    def back(number: int) -> int:
        while True:
            left, right = number >> half, number & mask
            for turn in reversed(range(6)):
                left, right = right ^ mixed(turn, left), left
            number = left << half | right
            if number < size:
                return number

    return back((there(number) + 1) % size)


def permute_text(key: bytes, label: str, text: str, letters: Callable[[str], str] = letters_like) -> str:
    """A keyed one-to-one mapping of lower-case texts with the same format."""
    places = [letters(ch) for ch in text]
    number, size = 0, 1
    for ch, like in zip(text, places):
        number, size = number * len(like) + like.index(ch), size * len(like)
    number, out = permute(key, f"{label}|{'|'.join(p[0] for p in places)}", number, size), []
    for like in reversed(places):
        number, at = divmod(number, len(like))
        out.append(like[at])
    return "".join(reversed(out))


def permute_outside(taken: Callable[[str], bool], key: bytes, label: str, text: str) -> str:
    """``permute_text`` among the texts that are not ``taken``, which have surrogates of their own."""
    fresh = permute_text(key, label, text)
    while taken(fresh):
        fresh = permute_text(key, label, fresh)
    return fresh


def hex_digits(ch: str) -> str:
    """What may stand for a character of a hexadecimal number."""
    return HEX if ch in HEX else ch


def check_digit(digits: str) -> str:
    """The last digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def card_spans(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of a row of numbers that are as long as a card number: the whole row, then from left to right, longest first.

    Only the last number of a part may have fewer than four digits, so rows of small numbers are no cards.
    """
    numbers = [m.span() for m in re.compile(r"\d+").finditer(text, start, end)]
    if sum(high - low for low, high in numbers) <= 19:
        yield start, end
    for i, (first, _) in enumerate(numbers):
        ends, digits = [], 0
        for low, high in numbers[i:]:
            digits += high - low
            if digits > 19:
                break
            if digits >= 13:
                ends.append(high)
            if high - low < 4:
                break
        yield from ((first, last) for last in reversed(ends))


def _card(key: bytes, value: str) -> str | None:
    digits = re.sub(r"\D", "", value)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + permute_text(key, "card", digits[1:-1])
    fresh = iter(body + check_digit(body))
    return re.sub(r"\d", lambda _: next(fresh), value)


def _iban(key: bytes, value: str) -> str | None:
    plain = value.replace(" ", "")
    number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = permute_text(key, "iban" + plain[:2], plain[4:])
    fresh = iter(f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02}{account}")
    return "".join(c if c == " " else next(fresh) for c in value)


def _ip(key: bytes, value: str) -> str:
    number = int.from_bytes(bytes(map(int, value.split("."))))
    return ".".join(map(str, permute(key, "ip", number, 1 << 32).to_bytes(4)))


def _ipv6(key: bytes, value: str) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    # Short forms such as a::b also occur in program text.
    return permute_text(key, "ipv6", value, hex_digits) if value.count(":") > 2 and re.search(r"\d", value) else None


def _email(key: bytes, value: str) -> str:
    name, _, host = value.partition("@")
    # Names under domains reserved for examples keep them; all others get one that no example has, so no real address results.
    reserved = re.search(r"(?:^|\.)(?:example\.(?:com|net|org)|example|test)$", host)
    own = host[: reserved.start()] if reserved else host
    end = host[reserved.start() :] if reserved else ".invalid"
    return f"{permute_text(key, 'email', name)}@{permute_text(key, 'host', own)}{end}"


def _person(key: bytes, value: str) -> str:
    out = []
    for name in value.split(" "):
        names = NAME_LISTS.get(name)
        if names:
            out.append(names[permute(key, names[0], names.index(name), len(names))])
        else:
            out.append(permute_outside(NAME_LISTS.__contains__, key, "surname", name))
    return " ".join(out)


def _secret(key: bytes, value: str) -> str:
    if set(value) <= set(HEX):
        return permute_text(key, "secret", value, hex_digits)
    return permute_outside(lambda fresh: set(fresh) <= set(HEX), key, "secret", value)


MAKERS: dict[str, Callable[[bytes, str], str | None]] = {
    "secret": _secret, "email": _email, "ip": _ip, "ipv6": _ipv6, "iban": _iban, "card": _card, "person": _person,
    "phone": lambda key, value: permute_text(key, "phone", value),
    "social": lambda key, value: permute_text(key, "social", value),
}


def _like(fresh: str, original: str) -> str:
    """``fresh`` in the upper and lower case of ``original``."""
    if original.isupper():
        return fresh.upper()
    return "".join(f.upper() if o.isupper() else f for f, o in zip(fresh, original)) + fresh[len(original) :]


@lru_cache(1 << 16)
def surrogate(key: bytes, kind: str, value: str) -> str | None:
    """The surrogate of an entity; None if the value turns out not to be one."""
    fresh = MAKERS[kind](key, value.lower())
    if fresh is None:
        return None
    return " ".join(map(_like, fresh.split(" "), value.split(" "))) if kind == "person" else _like(fresh, value)


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and kind, original and surrogate of every entity in it.

    Where patterns overlap, the earlier one in ``PATTERNS`` holds.  The parts of
    persons' names are replaced wherever else they stand.
    """
    spans: list[tuple[int, int, str, str]] = []

    def is_free(start: int, end: int) -> bool:
        after = bisect_left(spans, (start,))
        return (after == 0 or spans[after - 1][1] <= start) and (after == len(spans) or spans[after][0] >= end)

    digits = re.search(r"\d", text) is not None
    for kind, sign, pattern in PATTERNS:
        if not (digits if sign == DIGIT else sign in text):
            continue
        fresh_spans = []
        found = (m.span(2) for m in pattern.finditer(text))
        if kind == "card":
            found = (part for span in found for part in card_spans(text, *span))
        for start, end in found:
            if fresh_spans and start < fresh_spans[-1][1]:
                continue
            if is_free(start, end) and (fresh := surrogate(key, kind, text[start:end])) is not None:
                fresh_spans.append((start, end, kind, fresh))
        if fresh_spans:
            spans = sorted(spans + fresh_spans)
    names = {part for start, end, kind, _ in spans if kind == "person" for part in text[start:end].split(" ")}
    if names:
        again = re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names)))})(?!\w)", text)
        spans = sorted(spans + [(*m.span(), "person", surrogate(key, "person", m[0])) for m in again if is_free(*m.span())])
    out, at = [], 0
    for start, end, _, fresh in spans:
        out += [text[at:start], fresh]
        at = end
    return "".join(out) + text[at:], [(kind, text[start:end], fresh) for start, end, kind, fresh in spans]


ENTITIES = "array<struct<kind:string,original:string,surrogate:string>>"


def with_surrogates(docs: DataFrame, key: str, found: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; all other columns are as they were.

    ``found`` names a column to add, with kind, original and surrogate of every
    entity.  Whoever holds ``key`` can recompute surrogates, so keep it secret.
    """
    at, secret = docs.columns.index("text"), key.encode()
    entity = pa.list_(pa.struct([(name, pa.string()) for name in ("kind", "original", "surrogate")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(t, []) if t is None else replace_entities(t, secret) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in done], pa.string())
            if found:
                columns.append(pa.array([[dict(zip(("kind", "original", "surrogate"), e)) for e in each] for _, each in done], entity))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *([found] if found else [])])

    more = [T.StructField(found, T.DataType.fromDDL(ENTITIES))] if found else []
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *more]))


def shared_surrogates(docs: DataFrame, found: str = "found") -> DataFrame:
    """Surrogates that several originals of a kind share in the column ``found`` of ``with_surrogates``; there should be none."""
    each = docs.select(F.explode(found).alias("e")).select("e.kind", F.lower("e.original").alias("original"), F.lower("e.surrogate").alias("surrogate"))
    return each.distinct().groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).where("originals > 1")


def session_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.adpulse.surrogate.key``, or a public stand-in for trial runs."""
    return spark.conf.get("spark.adpulse.surrogate.key", "trial key, not secret")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced, checked for surrogates that two originals share."""
    docs = store(with_surrogates(load(spark, data_dir, "documents"), session_key(spark), "found"), "surrogates")
    shared = shared_surrogates(docs).count()
    if shared:
        raise ValueError(f"{shared} surrogates stand for several originals; use another key")
    return docs.drop("found")
