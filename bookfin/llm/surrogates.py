"""Personal data in texts replaced by made-up values of the same kind.

Every replacement is a keyed permutation of the values with the same format: digits
stay digits, vowels vowels, and given names stay in the list of their gender and
script. So different people never get the same replacement, and one person gets the
same one in every document, without any table of people. What a permutation can't
rule out is that a replacement is some other person's real value. A pass over the
corpus finds these few; they are permuted with further keys until each has a value
that is neither real nor given to anyone else, and joined to the texts that need them.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookfin.llm.frames import map_texts, replaced
from bookfin.llm.letters import CAPITAL, SMALL
from bookfin.runtime import shared_root

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|M|Mme|господин|госпожа"
#: A letter that isn't small, which scripts without capitals have too, and a word of a name.
_BIG, _ANY = rf"[^\W\d_{SMALL}]", r"[^\W\d_]"
NAME = rf"(?:{_BIG}{_ANY}+|{_BIG}(?=['’])|[^\W\d_{SMALL}{CAPITAL}])(?:[-'’]{_BIG}{_ANY}+)*"
#: "M" is also a size or a million: without a dot, two names have to follow.
_TITLE = TITLES.replace("|M|", rf"|M(?=\.| {NAME} {NAME})|")
_BETWEEN = "von|van|zu|de|del|della|der|den|di|da|la|le|du"
NAME_WORD = re.compile(rf"(?<!\w){NAME}")
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d))"
    r"|(?P<phone>(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
    r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,2}|[0０]\d)(?:[ .-]\d{2}){4}|\+\d{8,15}|[0０](?![0０])\d{9,10})(?!\d))"
    rf"|(?<![\w'’])(?:(?:{_TITLE})\.? )+(?P<name>(?:(?:{NAME}|{_BIG}\.) ){{0,2}}(?:(?:{_BETWEEN}) ){{0,3}}{NAME})"
)
#: A line without any of these holds no entity, which is quick to tell.
SIGNS, TITLE_SIGNS = re.compile(r"[\d@]"), [x + end for x in TITLES.split("|") for end in (" ", ". ")]
#: Given names by gender and script. Others are permuted letter by letter.
GIVEN = (
    ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Marie", "Mary", "Nina", "Sarah", "Sofia"),
    ("Adam", "Carlos", "Daniel", "David", "Felix", "Hugo", "James", "John", "Lucas", "Paul", "Peter", "Thomas"),
    ("Анна", "Елена", "Ирина", "Мария", "Ольга", "Юлия"),
    ("Алексей", "Борис", "Иван", "Михаил", "Павел", "Сергей"),
)
LISTED = {x for names in GIVEN for x in names}
#: Letters that stand for each other.
LETTERS = [x for y in ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "äöü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ", "0123456789") for x in {y, y.upper()}]
CLASS = {c: x for x in LETTERS for c in x}
#: Scripts whose letters all stand for each other.
LARGE_SCRIPTS = ((0x4E00, 0x9FFF), (0xAC00, 0xD7A3))
ROUNDS = 6
#: After so many further keys, names, phone numbers and e-mail addresses also get longer: then their format has too few values.
SAME_LENGTH = 4
#: Columns that texts have in between.
TEXT_KEY, CHANGES = "_text_key", "_changes"
#: Texts with values of their own that are broadcast; more are joined by a shuffle.
BROADCAST = 100_000


def _shifts(key: bytes, *parts) -> bytes:
    return hmac.new(key, repr(parts).encode(), hashlib.sha256).digest()


def permuted(values: list[int], sizes: list[int], key: bytes, what: str) -> list[int]:
    """A keyed permutation of all lists with these ``sizes``: halves shift each other in turn."""
    values, half = list(values), len(values) // 2
    if len(values) < 2:
        return [(v + _shifts(key, what, sizes)[0]) % n for v, n in zip(values, sizes)]
    for r in range(ROUNDS):
        moved, others = (range(half), values[half:]) if r % 2 else (range(half, len(values)), values[:half])
        for k in moved:
            if (k - moved.start) % 8 == 0:
                random = _shifts(key, what, r, k, sizes, others)
            at = (k - moved.start) % 8 * 4
            values[k] = (values[k] + int.from_bytes(random[at : at + 4], "big")) % sizes[k]
    return values


@lru_cache(10_000)
def letters_like(c: str) -> str:
    """The letters that may stand for ``c``, with ``c`` itself; none for marks.

    Scripts that aren't listed are told apart by the place of their letters in Unicode.
    """
    if c in CLASS or not c.isalpha():
        return CLASS.get(c, "")
    for first, last in LARGE_SCRIPTS:
        if first <= ord(c) <= last:
            return "".join(map(chr, range(first, last + 1)))
    block = ord(c) & ~127
    return "".join(x for x in map(chr, range(block, block + 128)) if unicodedata.category(x) == unicodedata.category(c) and x not in CLASS)


def _letters(text: str, key: bytes, what: str) -> str:
    places = [k for k, c in enumerate(text) if letters_like(c)]
    sets = [letters_like(text[k]) for k in places]
    found = list(text)
    for k, letters, v in zip(places, sets, permuted([x.index(text[k]) for k, x in zip(places, sets)], [len(x) for x in sets], key, what)):
        found[k] = letters[v]
    return "".join(found)


def _check_digit(digits: str) -> int:
    return -sum(int(d) if k % 2 else int(d) * 2 // 10 + int(d) * 2 % 10 for k, d in enumerate(reversed(digits))) % 10


def bare_number(value: str) -> str:
    """The digits of a number, in whatever script they are, as 0 to 9, with a leading plus sign."""
    return "+" * value.startswith("+") + "".join(str(unicodedata.decimal(c)) for c in value if c.isdecimal())


def as_written(value: str, number: str) -> str:
    """``number`` with the separators and the kind of digits of ``value``. What it is longer comes last."""
    new = iter(number.lstrip("+"))
    return "".join(chr(ord(c) - unicodedata.decimal(c) + int(next(new))) if c.isdecimal() else c for c in value) + "".join(new)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The value that stands for ``value``; for names, ``value`` is the family name, with or without given names before it."""
    if kind == "email":
        person, _, host = value.partition("@")
        return f"{_letters(person.lower(), key, f'email {host.lower()}')}@{host}"
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in value.split(".")], [256] * 4, key, kind)))
    if kind == "card":  # the issuer's digit stays, and a valid number stays valid
        digits = bare_number(value)
        body = digits[0] + _letters(digits[1:-1], key, kind + digits[0])
        return as_written(value, body + str((int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(body)) % 10))
    if kind == "phone":  # so does the country, of which two digits tell enough
        number = bare_number(value)
        country = re.match(r"\+[17]|\+\d\d|", number)[0]
        return as_written(value, country + _letters(number[len(country) :], key, kind + country))
    *given, family = value.split(" ")
    return " ".join([*(_given(x, family, key) for x in given), _letters(family, key, "family")])


def _given(given: str, family: str, key: bytes) -> str:
    """The given name that stands for ``given`` in this family; words like "von" stay."""
    if given[0].islower():
        return given
    for names in GIVEN:
        if given in names:
            return names[(names.index(given) + _shifts(key, "given", family)[0]) % len(names)]
    while (given := _letters(given, key, "given " + family)) in LISTED:  # those stand for each other
        pass
    return given


def _may_hold(line: str) -> bool:
    return SIGNS.search(line) is not None or any(x in line for x in TITLE_SIGNS)


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each entity of a text; none spans lines.

    A name found behind a title is also found where the text has it without one.
    """
    found, at = [], 0
    for line in (text or "").split("\n"):
        if _may_hold(line):
            for m in ENTITY.finditer(line):
                kind = next(k for k in ("email", "ip", "card", "phone", "name") if m[k] is not None)
                found.append((at + m.start(kind), at + m.end(), kind, m[kind]))
        at += len(line) + 1
    names = [value.split(" ") for *_, kind, value in found if kind == "name"]
    return sorted(found + _mentions(text or "", found, names)) if names else found


def _mentions(text: str, found: list[tuple[int, int, str, str]], names: list[list[str]]) -> list[tuple[int, int, str, str]]:
    """Where else the text has one of ``names``, with or without a given name."""
    families, given = {x[-1] for x in names}, LISTED.union(*(x[:-1] for x in names))
    mentions = []
    for start, end in zip([0, *(x[1] for x in found)], [*(x[0] for x in found), len(text)]):
        first = before = -1  # start and end of the given names just passed
        for m in NAME_WORD.finditer(text, start, end):
            follows = m.start() == before + 1 and text[before] == " "
            if m[0] in families:
                at = first if follows else m.start()
                mentions.append((at, m.end(), "name", text[at : m.end()]))
            elif m[0] in given:
                first, before = first if follows else m.start(), m.end()
    return mentions


def one_person(kind: str, value: str) -> str:
    """What all spellings of ``value`` have in common; for names, the family."""
    if kind in ("card", "phone"):
        return bare_number(value)
    return value.lower() if kind == "email" else value.rpartition(" ")[2] if kind == "name" else ".".join(str(int(x)) for x in value.split("."))


def replaced_text(text: str, key: bytes, first: Callable[[str, str], str], others: dict[tuple[str, str], str]) -> tuple[str, int]:
    """``text`` with its entities' replacements, from ``others`` where it has one, and their number."""
    parts, done, found = [], 0, entities(text)
    for start, end, kind, value in found:
        person = one_person(kind, value)
        new = others.get((kind, person)) or first(kind, person)
        if kind == "email":  # the host stays as it is written
            new = new.partition("@")[0] + value[value.index("@") :]
        if kind in ("card", "phone"):
            new = as_written(value, new)
        if kind == "name":
            new = " ".join([*(_given(x, person, key) for x in value.split(" ")[:-1]), new])
        parts += [text[done:start], new]
        done = end
    return "".join([*parts, text[done:]]), len(found)


def another(kind: str, value: str, key: bytes, attempt: int) -> str:
    """A further replacement for ``value``, in case those of earlier attempts are taken."""
    if attempt > SAME_LENGTH and kind in ("name", "email", "phone"):
        value, at, host = value.partition("@")
        value = "".join(c if len(letters_like(c)) > 1 or not c.isalpha() else "e" for c in value) + (("00" if kind == "phone" else "ne") * attempt)[: attempt - SAME_LENGTH] + at + host
    return surrogate(kind, value, key + b"again%d" % attempt)


def _mapped(values: DataFrame, new: Callable[[str, str], str]) -> DataFrame:
    """``kind`` and ``value`` with their replacement ``new``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [new(*x) for x in zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist())]
            yield replaced(batch, {"new": pa.array(found, pa.string())}, ["kind", "value", "new"])

    return map_texts(values.select("kind", "value"), each, "kind string, value string, new string")


def _settled(values: DataFrame, key: bytes) -> DataFrame | None:
    """``kind``, ``value`` and ``new`` of those ``values`` whose first replacement is a real value, if there are any."""
    first = _mapped(values, lambda kind, value: surrogate(kind, value, key)).checkpoint()
    real = first.select(F.col("value").alias("new"))
    left, settled, attempt = first.join(real, "new", "left_semi").select("kind", "value").checkpoint(), None, 0
    taken = real.union(first.select("new"))
    while not left.isEmpty():
        attempt += 1
        tried = _mapped(left, lambda kind, value, attempt=attempt: another(kind, value, key, attempt)).checkpoint()
        free = tried.join(taken, "new", "left_anti")
        chosen = free.groupBy("new").agg(F.min(F.struct("kind", "value")).alias("of")).select("of.kind", "of.value", "new").checkpoint()
        settled = chosen if settled is None else settled.union(chosen)
        taken = taken.union(chosen.select("new"))
        left = left.join(chosen, ["kind", "value"], "left_anti").checkpoint()
    return settled


def _changes(docs: DataFrame, key: bytes) -> DataFrame | None:
    """By hash of the text, the replacements that aren't the first ones, if there are any."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted({(at, kind, one_person(kind, value)) for at, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for *_, kind, value in entities(text)})
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))], [TEXT_KEY, "kind", "value"])

    places = map_texts(docs.select(F.xxhash64("text").alias(TEXT_KEY), "text"), each, f"{TEXT_KEY} long, kind string, value string").checkpoint()
    settled = _settled(places.select("kind", "value").distinct(), key)
    if settled is None:
        return None
    found = places.join(settled, ["kind", "value"]).groupBy(TEXT_KEY).agg(F.collect_set(F.struct("kind", "value", "new")).alias(CHANGES)).checkpoint()
    return F.broadcast(found) if found.count() <= BROADCAST else found


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Finds e-mail and IP addresses, card and phone numbers, and names behind a title, which
    are then replaced in the whole text.
    ``key`` decides the replacements; keep it secret. E-mail hosts stay. ``n_replaced``
    takes the place of a column of that name, all others stay. Missing texts stay missing.
    Repeated rows get equal texts; an empty table stays empty. No replacement is a real
    value of the corpus or stands for two people; where a format has too few values for
    that, names, phone numbers and e-mail addresses get longer.
    """
    shared_root(docs.sparkSession)
    docs = docs.drop("n_replaced")
    schema = StructType([*docs.schema.fields, StructField("n_replaced", LongType())])
    changes = _changes(docs, key)
    if changes is not None:
        docs = docs.withColumn(TEXT_KEY, F.xxhash64("text")).join(changes, TEXT_KEY, "left").drop(TEXT_KEY)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = lru_cache(100_000)(lambda kind, value: surrogate(kind, value, key))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            own = batch.column(CHANGES).to_pylist() if CHANGES in batch.schema.names else [None] * len(texts)
            results = [(None, 0) if x is None else replaced_text(x, key, first, {(c["kind"], c["value"]): c["new"] for c in o or ()}) for x, o in zip(texts, own)]
            yield replaced(batch, {"text": pa.array([t for t, _ in results], pa.string()), "n_replaced": pa.array([n for _, n in results], pa.int64())}, schema.names)

    return map_texts(docs, each, schema)
