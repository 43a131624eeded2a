"""Phrases that a plain count finds, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from bookfin.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def plainly(rows, width, least, absorbed, top):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, width + 1):
                counts.update((lang or "und", *words[k : k + n]) for k in range(len(words) - n + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(10**6 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            longer = [n for p, n in counts.items() if p[0] == lang and len(p) > len(words) + 1 and n >= least and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))]
            if not any(100 * n >= absorbed * a for n in longer):
                found.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    found.sort()
    ranks = Counter()
    return [(lang, ranks[lang], p.decode(), -a, left, right, total[lang], -s) for lang, s, a, p, left, right in found if not ranks.update([lang]) and ranks[lang] <= top]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    words = ["a", "the", "The", "é", " x", "rope", "of", "old", "ship", "<s>", "sea\x85"]
    weights = [9, 9, 5, 2, 1, 2, 6, 1, 1, 1, 1]
    texts = ["".join(w + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for w in r.choices(words, weights, k=60)) for _ in range(80)]
    texts += [None, "", " ", "\n.,", "new york city " * 30, "the the the the " * 40, texts[0], texts[0]]
    return [(k, t, [None, "en", "de", "x y\n"][k % 4], "p", "n") for k, t in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"BUCKETS": 50, "SORTED": 500, "CHUNK": 2000, "SAMPLE": 1.0}])
@pytest.mark.parametrize("width", [3, 4])
def test_as_plain_counts(spark, rows, monkeypatch, limits, width):
    for name, value in limits.items():  # many buckets, parts and very common words
        monkeypatch.setattr(c, name, value)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, absorbed, top in ((4, 50, 2000), (10, 80, 7)):
        found = sorted(tuple(r) for r in c.collocations(docs, width, least, absorbed, top).collect())
        expected = sorted(plainly(rows, width, least, absorbed, top))
        assert found == expected and len(expected) > 9


def test_empty_tables_and_rare_words(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert c.collocations(empty).count() == 0
    assert c.collocations(spark.createDataFrame([(1, "only once here", "en", "", "")], SCHEMA)).count() == 0


def test_exact_beyond_64_bits(spark, monkeypatch):
    a = 4_000_000_007
    counts = spark.createDataFrame([("en", "", 10**12), ("en", "x", a), ("en", "y", a + 2), ("en", "x y", a)], "lang string, phrase string, n long")
    monkeypatch.setattr(c, "phrase_counts", lambda *_: counts)
    assert [tuple(r) for r in c.collocations(counts.withColumnRenamed("phrase", "text")).collect()] == [("en", 1, "x y", a, a, a + 2, 10**12, 10**6 * a // (a + 2))]
