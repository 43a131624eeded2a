"""Passwords, keys and tokens in texts, found by one automaton for all rules.

A single pass over a line's bytes tells which rules have a match in it. Only those
few lines are then matched rule by rule for the exact places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from bookfin.llm.automaton import Automaton
from bookfin.llm.frames import map_texts


@dataclass(frozen=True)
class Rule:
    """``head`` followed by a run of ``run`` characters, of which ``least`` make it a secret, and by ``tail``.

    Matches hold no line end. The automaton looks for ``sign``, a part of every match, if
    there is one: long counts and open runs side by side would make it very large.
    """

    kind: str
    head: str
    run: str
    least: int
    tail: str = ""
    sign: str = ""

    @property
    def matcher(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.head}({self.run}+){self.tail}".encode())

    @property
    def scanned(self) -> bytes:
        return (self.sign or f"{self.head}{self.run}{{{self.least}}}").encode()


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 12),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?", "-", 5, sign=r"PRIVATE\x20KEY"),
    Rule("github", "(?:gh[opsur]_|github_pat_)", "[A-Za-z0-9_]", 36, sign="(?:gh[opsur]|github_pat)_"),
    Rule("slack", "(?:xox[abeoprs]|xapp)-", "[A-Za-z0-9-]", 10, sign="(?:xox[abeoprs]|xapp)-"),
    Rule("google", "AIza", "[A-Za-z0-9_-]", 35, sign="AIza"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.", "[A-Za-z0-9_-]", 16, sign=r"\.eyJ"),
    Rule("url_password", r"[A-Za-z][A-Za-z0-9+.-]{0,20}://[^\x00-\x20/?#:@]{0,200}:", r"[^\x00-\x20/?#@]", 1, tail="(?=@)", sign="://"),
)


def _spans(text: bytes, rules: tuple[Rule, ...], matchers: list[re.Pattern[bytes]], automaton: Automaton) -> list[dict]:
    found, before, done = [], 0, 0  # before: characters in the text's first done bytes
    start = 0
    for line in text.split(b"\n"):
        if hits := automaton.search(line):
            before += len(text[done:start].decode())
            done = start
            for k, rule in enumerate(rules):
                if hits >> k & 1:
                    for m in matchers[k].finditer(line):
                        if len(m[1]) >= rule.least:
                            at = before + len(line[: m.start()].decode())
                            found.append((at, k, {"kind": rule.kind, "start": at, "end": at + len(m[0].decode())}))
        start += len(line) + 1
    return [x for *_, x in sorted(found, key=lambda x: x[:2])]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Places of secrets in each text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``
    (characters, end exclusive) by start, then in the order of ``rules``. Matches of
    one rule don't overlap; those of different rules may. A missing or empty text has
    none. Repeated rows and missing ids stay as they are; an empty table gives no rows;
    other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(Automaton([r.scanned for r in rules]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [r.matcher for r in rules]
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([_spans(x or b"", rules, matchers, automaton.value) for x in texts], kind)], ["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), each, f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")
