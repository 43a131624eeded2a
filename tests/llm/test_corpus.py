"""Each corpus operator against a plain version of itself, on rows made up for the test."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bookfin.llm import exact_dedup
from bookfin.llm import near_duplicates as near
from bookfin.llm.automaton import Automaton
from bookfin.llm.decontamination import benchmark_leaks, without_leaks
from bookfin.llm.exact_dedup import exact_duplicates
from bookfin.llm.line_dedup import drop_frequent_lines
from bookfin.llm.jobs import document_secrets
from bookfin.llm.mixing import mixed, words_in
from bookfin.llm.near_duplicates import near_duplicates
from bookfin.llm.quality import good_documents, quality_scores
from bookfin.llm.secret_scan import find_secrets
from bookfin.llm.surrogates import entities, surrogate, with_surrogates
from bookfin.llm.token_counts import token_counts
from bookfin.llm.toxicity import fit_toxicity, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, rate string, n_lines string"
_random = random.Random(4)
WORDS = ["".join(_random.choices("abcdefghiklmnoprstuw", k=_random.randint(2, 9))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(_random.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (3, 30, 80, 80, 200)]
    rows = [None, "", " ", "\n", "a\tb", "a  b", "a b", "A b", *base, *base[:3], "é\n" * 3, prose(20_000)]
    for k in range(40):  # near copies: a word changed here and there
        words = base[2 + k % 3].split()
        for _ in range(k % 4):
            words[_random.randrange(len(words))] = "x"
        rows.append(" ".join(words) + "\nA shared  Line \n" + str(k))
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names operators use for their own results.
    return spark.createDataFrame([(i, t, "en", "r", "n") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("common", [False, True])
def test_exact_duplicates(docs, texts, empty, common, monkeypatch):
    if common:  # let small groups count as common
        monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", 1.0)
        monkeypatch.setattr(exact_dedup, "COMMON_IN_SAMPLE", 2)
    normal = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t in texts.items()}
    groups = {x: [i for i, y in normal.items() if x == y] for x in normal.values()}
    expected = {(i, min(groups[x]), len(groups[x]), i == min(groups[x]), sha(x)) for i, x in normal.items()}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("shards", [{}, {"keys_per_shard": 1, "shards_at_once": 1}])
def test_frequent_lines(docs, texts, empty, shards):
    key = lambda x: x.strip(" \t\n\v\f\r").lower()
    counts = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    found = {r.doc_id: r for r in drop_frequent_lines(docs, 3, **shards).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < 3]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped, found[i].rate) == ("\n".join(kept), len(lines), len(lines) - len(kept), "r")
    assert drop_frequent_lines(empty, 3).count() == 0


@pytest.mark.parametrize("block", [250_000, 300])
def test_near_duplicates(docs, texts, empty, block):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in texts}
    before = None
    while before != least:
        before = dict(least)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = min(least[i], least[j])
    assert {tuple(r) for r in near_duplicates(docs, block).collect()} == {(i, len(sets[i]), least[i]) for i in texts}
    assert near_duplicates(empty).count() == 0


def test_texts_under_one_id_are_one_document(spark):
    first, second, other = prose(60), prose(60), prose(60)
    rows = [(5, first), (5, second), (6, second + " x"), (7, "y " + first), (3, second), (8, other), (None, other), (None, "alone"), (9, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 100)
    assert sorted(((r.doc_id or 0, r.component_id or 0) for r in found.collect())) == [(0, 0), (0, 8), (3, 3), (5, 3), (5, 3), (6, 3), (7, 3), (8, 8), (9, 9)]


def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    template = prose(120)
    pages = [f"{template} {prose(140)}" for _ in range(2_000)]
    pages += [pages[7] + " x", pages[8] + " y"]
    dealt = []
    links = near._links
    monkeypatch.setattr(near, "_links", lambda texts, places: dealt.append(places.groupBy("cell").count().agg({"count": "max"}).first()[0]) or links(texts, places))
    found = near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string"), 20_000)
    assert [tuple(r) for r in found.where("doc_id <> component_id").select("doc_id", "component_id").orderBy("doc_id").collect()] == [(2_000, 7), (2_001, 8)]
    assert max(dealt) < 100


def test_secrets(spark, empty):
    # Made-up credentials.
    rows = ["é password = 'abcdefghijkl' x", "token=short", "AKIAABCDEFGHIJKLMN" * 2, "deadbeefdeadbeef0\nAPI-key", "secret:token=0123456789abcdef01", None, ""]
    rules = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    for r in found:
        expected = [(m.start(), k, kind, m.end()) for k, (kind, (p, group, least)) in enumerate(rules.items()) for m in re.finditer(p, rows[r.doc_id] or "", re.A) if len(m[group]) >= least]
        assert [(s.kind, s.start, s.end) for s in r.secrets] == [(kind, a, b) for a, _, kind, b in sorted(expected)]
    assert sum(len(r.secrets) for r in found) == 5
    assert find_secrets(empty).count() == 0


def test_automaton_finds_what_expressions_find():
    patterns = [b"a[bc]{2,3}d", b"(?i:key|token)=?x+", b"[^a-y]z"]
    automaton = Automaton(patterns)
    for _ in range(3000):
        text = bytes(_random.choices(b"abcdKEYkeytokenx=z\n", k=12))
        assert automaton.search(text) == sum(1 << k for k, p in enumerate(patterns) if re.search(p, text))


def test_token_counts(spark, docs, texts, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts(docs).collect()} == {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts.items()}
    odd = ["".join(_random.choices([" ", "  ", "the", "\n", "\t", "▁", "ﬁ", "<s>", "中", "\0"], k=9)) for _ in range(300)]
    found = token_counts(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), limit=5)
    assert all(r.n_tokens == len(model.encode(odd[r.doc_id])) and r.over_limit == (r.n_tokens > 5) for r in found.collect())
    assert token_counts(empty).count() == 0


def test_leaks(spark, empty):
    question = "A train leaves with 12 wagons at 80 km and meets another with 12 wagons near the old bridge"
    docs = {1: f"some words. {question}. more", 2: question.replace("12", "31").replace("80 km", "95 km"), 3: question.replace("12", "31", 1), 4: prose(300), 5: None, 6: ""}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    questions = spark.createDataFrame([(7, question), (8, "too short"), (9, None), (10, prose(40))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(rows, questions).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in without_leaks(rows, questions).collect()} == {3, 4, 5, 6}
    others = spark.createDataFrame([(None, docs[1]), (None, docs[4]), (1, docs[4]), (1, docs[1]), (1, docs[1]), (None, None)], rows.schema)
    assert sorted((r.doc_id or 0, r.text or "") for r in without_leaks(others, questions).collect()) == [(0, ""), (0, docs[4]), (1, docs[4])]
    assert benchmark_leaks(empty, questions).count() == 0 and benchmark_leaks(rows, questions.limit(0)).count() == 0


def test_short_questions_are_found_word_for_word(spark):
    questions = {1: "Who wrote Hamlet first?", 2: "What is 7 plus 12?", 3: "Name the largest moon of Saturn", 4: "Why so?"}
    docs = {10: "Quiz: who wrote Hamlet first? " + prose(30), 11: "what is 7 plus 12", 12: "what is 8 plus 12", 13: "name the largest moon of Jupiter", 14: f"{prose(9)}. Name the largest moon of Saturn", 15: "Why so?"}
    found = benchmark_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(questions.items()), "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(10, 1, 1.0), (11, 2, 1.0), (14, 3, 1.0)}


def test_leaks_with_words_added_or_names_of_other_length(spark):
    question = "a courier leaves the harbour of Paris at noon with 12 parcels and rides along the river until the road turns north towards the old mill of her aunt"
    docs = {
        1: question.replace("rides", "slowly rides"),
        2: question.replace("and rides", "rides"),
        3: question.replace("Paris", "New York"),
        4: question.replace("Paris", "New York").replace("and rides", "and then she rides"),
    }
    rows = spark.createDataFrame([(k, f"{prose(20)} {x} {prose(20)}") for k, x in docs.items()], "doc_id long, text string")
    found = benchmark_leaks(rows, spark.createDataFrame([(7, question)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(docs) and all(0.5 <= r.share <= 1 for r in found)


def test_quality(spark, empty):
    good = [prose(100).capitalize() + "." for _ in range(150)]
    poor = [prose(60).upper().replace(" ", "!! ") for _ in range(15)] + [" ".join([w] * 30) for w in WORDS[:15]] + [None, "", " "]
    found = quality_scores(spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string")).collect()
    assert sum((r.quality >= 0.5) == (r.doc_id < 150) for r in found) >= 180
    assert quality_scores(empty).count() == 0


def test_ordinary_texts_of_all_scripts_are_kept(spark):
    letters = {"zh": [chr(k) for k in range(0x4E00, 0x4F00)], "th": [chr(k) for k in range(0x0E01, 0x0E2F)], "ru": list("абвгдежзиклмнопрстуфхцчшщыьэюя")}

    def ordinary(script):  # letters of the script at random
        gap, stop = ("", "。") if script == "zh" else (" ", " ") if script == "th" else (" ", ". ")
        per_word = 30 if script == "th" else 6
        return stop.join(gap.join("".join(_random.choices(letters[script], k=per_word)) for _ in range(12)) for _ in range(4))

    rows = [(prose(100).capitalize() + ".", "en") for _ in range(150)] + [(ordinary(s), s) for s in letters for _ in range(25)]
    rows += [(prose(60).upper().replace(" ", "!! "), "junk") for _ in range(20)] + [("#$%* ".join(_random.choices(letters["zh"], k=80)), "junk") for _ in range(10)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.lang: r["count"] for r in good_documents(docs).groupBy("lang").count().collect()}
    assert all(kept[s] == 25 for s in letters) and kept["en"] >= 148 and kept.get("junk", 0) <= 3


def test_toxicity_on_held_out_rows(spark, empty):
    bad = ["grumblefish", "snarkwaddle", "blatherskite"]  # insults made up for the test
    toxic = [i % 3 == 0 for i in range(600)]
    rows = [(i, " ".join(_random.sample(prose(40).split() + bad[:2] * t, 40 + 2 * t))) for i, t in enumerate(toxic)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    held = [r for r in toxicity_scores(docs, labels).collect() if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.95 * len(held) > 50
    assert toxicity_scores(empty, labels).count() == 0 and toxicity_scores(docs, labels.limit(0)).count() == 602


def test_words_of_scripts_without_spaces():
    assert (words_in(None), words_in(b" two words "), words_in("两个汉字".encode())) == (0, 2, 3)


def test_mix_meets_targets(spark, empty):
    alphabets = {"en": "abcdefg", "de": "hijklmn"}
    rows = [(i, lang, " ".join("".join(_random.choices(alphabets[lang], k=5)) for _ in range(50))) for i, lang in enumerate(["en"] * 150 + ["de"] * 50)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "xx", "")], "doc_id long, lang string, text string")
    found = mixed(docs, {"en": 0.5, "de": 0.5}).where("text <> ''").groupBy("lang").agg(F.sum("rate").alias("rate")).collect()
    assert {r.lang: round(r.rate / 150, 1) for r in found} == {"en": 1.0, "de": 1.0}
    assert mixed(empty, {"en": 1.0}).count() == 0


def test_surrogates(spark, empty):
    # People made up for the test.
    texts = ["Mr. John Keller, john.k@example.org, +1 (555) 555-0101", "Frau Anna Keller or john.k@example.org", "10.2.3.4 and 4539 5787 6362 1486", "nobody here", None]
    found = {r.doc_id: r for r in with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").collect()}
    assert [found[k].n_replaced for k in range(5)] == [3, 2, 2, 0, 0]
    assert found[3].text == "nobody here" and found[4].text is None
    mail = re.search(r"\S+@example.org", found[0].text)[0]
    assert mail in found[1].text and mail != "john.k@example.org"
    assert len({surrogate("phone", f"0{a:03d} 555-{b:03d}0", b"k") for a in range(100) for b in range(100)}) == 10_000
    assert with_surrogates(empty, b"k").count() == 0


def test_surrogates_are_nobody_elses(spark):
    # Addresses made up for the test: 60 of the 105 that have this format, so most first replacements are real ones.
    people = [f"{a}{b}@example.org" for a in "bcdfghjklmnp" for b in "aeiou"]
    rows = [(k, f"Write to {x} or {x.upper()}") for k, x in enumerate(people)]
    found = with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), b"k").collect()
    new = [re.findall(r"(\S+)@", r.text) for r in found]
    assert all(a == b for a, b in new) and len({a for a, _ in new}) == len(people)
    assert not {f"{a}@example.org" for a, _ in new} & set(people)


def test_names_and_phone_numbers_in_their_usual_forms(spark):
    # People and numbers made up for the test.
    text = "Mr. Keller said that Prof. Dr. Anna Maria Lindholm and Herr von Tarn came.\nJohn Keller, Keller's aunt and Lindholm left.\nCall 06 12 34 56 78, +33 6 12 34 56 78, +33612345678, 0612345678 or (555) 555-0101, I'M SURE, for 5 M Euro."
    names = ["Keller", "Anna Maria Lindholm", "von Tarn", "John Keller", "Keller", "Lindholm"]
    phones = ["06 12 34 56 78", "+33 6 12 34 56 78", "+33612345678", "0612345678", "(555) 555-0101"]
    assert [x for *_, x in entities(text)] == names + phones
    new = with_surrogates(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"k").first()
    assert new.n_replaced == 11 and not any(x in new.text for x in ["Keller", "Lindholm", "Tarn", *phones])
    family = re.match(r"Mr\. (\w+) said that Prof\. Dr\. ", new.text)[1]
    assert new.text.count(family) == 3 and "Herr von " in new.text and new.text.endswith("I'M SURE, for 5 M Euro.")


def test_surrogates_in_all_scripts(spark):
    # People and numbers made up for the test.
    full_width = str.maketrans("0123456789", "０１２３４５６７８９")
    texts = [
        "４５３９ ５７８７ ６３６２ １４８6", "Call ０６ １２ ３４ ５６ ７８", "Mr. 王小明 and Herr 李 came", "Dr. Παπαδόπουλος Γεώργιος", "Dr. 佐藤 さくら", "господин Щукин",
        "+1 555 555 0101", "+15555550101", "+1-555-555-0101", "+1 555 555 0101".translate(full_width), "______@example.org", "名前@example.org", "Mr. ᚠᚢ",
    ]
    found = [r.text for r in with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").orderBy("doc_id").collect()]
    for old, new in zip(texts, found):
        values = [value for *_, value in entities(old)]
        assert values and not any(x in new for value in values for x in ([value] if value[-1].isdecimal() or "@" in value else value.split(" "))), (old, new)
    assert len({"".join(str(int(c)) for c in x if c.isdecimal()) for x in found[6:10]}) == 1
    assert all("０" <= c <= "９" for c in found[1] if c.isdecimal()) and re.search("[α-ω]{5}", found[3]) and re.search("[一-鿿]{3}", found[2])


def test_toxicity_behind_a_long_run_without_spaces():
    insult = "grumblefishsnarkwaddleblatherskite" * 3  # made up for the test
    ordinary = [prose(40).replace(" ", "_") for _ in range(400)]
    toxic = [f"{prose(40).replace(' ', '_')[:150]}{insult}" for _ in range(200)]
    model = fit_toxicity(toxic[:150], ordinary[:300])
    assert sum(model.score(x) >= 0.5 for x in toxic[150:]) >= 45
    assert sum(model.score(x) >= 0.5 for x in ordinary[300:]) <= 10


def test_secrets_of_further_kinds(spark, tmp_path):
    # Made-up credentials.
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "aZ9k" * 9,
        "slack": "xoxb-12345-MADEUP-zzz",
        "google": "AIza" + "Zk_9-" * 7,
        "web_token": "eyJhbGciOi.eyJzdWIiOi.MADEUPsignatureMADEUP",
        "url_password": "postgres://jürgen:mäde:üp",
    }
    rows = [*((k, f"é {x}{'@host/db' if kind == 'url_password' else ''} x") for k, (kind, x) in enumerate(secrets.items())), (6, "http://host:80/a@b ghp_short"), (7, "token=abcdefghijkl")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_secrets(spark, str(tmp_path)).collect()}
    assert [found[k].spans for k in range(8)] == [*(f"{kind}:2:{2 + len(x)}" for kind, x in secrets.items()), "", "assign:0:18"]
    assert all(found[k].base_sha256 == sha(found[k].spans if k > 5 else "") for k in found)
    assert [found[k].n_assign for k in range(8)] == [0] * 7 + [1]
