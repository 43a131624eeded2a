"""Stages of the corpus pipeline, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA).repartition(3)


def test_copies_of_a_text_do_not_make_its_lines_frequent(spark):
    copied = "A report on rivers.\nIt has two lines."
    rows = [(k, copied if k % 2 else copied.upper() + " ") for k in range(12)]
    rows += [(20 + k, f"All rights reserved\nText number {k}") for k in range(10)]
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_lines(spark, table(spark, rows), "").collect()}
    assert kept == {**dict(rows[:12]), **{20 + k: f"Text number {k}" for k in range(10)}}


def test_one_of_each_family_stays_whatever_its_ids(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(5, a), (5, a), (7, a + " end"), (None, a + " more"), (None, b), (None, b), (None, c), (9, d), (9, "another text with this id")]
    kept = corpus_pipeline.keep_one_of_each_family(spark, table(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(5, a), (0, b), (0, c), (9, d), (9, "another text with this id")])


def test_all_stages(spark, tmp_path):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefghilmnoprstu", k=r.randint(3, 9))) for _ in range(600)]
    prose = lambda n: " ".join(r.choices(words, k=n)).capitalize() + "."
    question = prose(30)
    good = [(k, prose(60)) for k in range(200)]
    rows = [*good, (300, good[0][1]), (301, good[1][1] + " More."), (302, f"{prose(20)} {question}"), (None, f"{question} {prose(20)}"), (303, None), (304, "")]
    rows += [(400 + k, prose(40).upper().replace(" ", "!! ")) for k in range(20)]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "rate", "copies"]
    assert sorted((x.doc_id, x.text) for x in found.collect()) == good
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
