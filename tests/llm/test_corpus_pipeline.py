"""Stages of the corpus pipeline, alone and in a row, on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline
from apportion.llm.tables import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def after_dedup(spark, rows):
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), "")
    return sorted(r.text for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect())


@pytest.fixture(scope="module")
def texts():
    return [" ".join(f"t{i}w{j}" for j in range(60)) for i in range(4)]


def test_a_repeated_row_stays_once(spark, texts):
    docs = table(spark, [(1, texts[0]), (1, texts[0]), (2, texts[1]), (3, texts[2]), (4, texts[2])])
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "")
    rows = {r.text: r.doc_id for r in kept.collect()}
    assert kept.count() == 3 and rows in ({texts[0]: 1, texts[1]: 2, texts[2]: i} for i in (3, 4))


def test_no_text_is_lost_over_missing_or_shared_ids(spark, texts):
    a, b, c, d = texts
    assert after_dedup(spark, [(None, a), (1, a), (None, b), (None, c), (None, c)]) == sorted([a, b, c])
    assert after_dedup(spark, [(5, a), (5, b), (1, a), (9, b), (5, c), (None, d)]) == sorted([a, b, c, d])


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(3)
    clean = [" ".join("the" if j % 6 == 0 else f"word{rng.randrange(9000)}" for j in range(120)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(clean)] + [(100, clean[0]), (None, clean[1]), (101, "too short"), (102, None), (103, "")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs = read(spark, str(tmp_path), "documents")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[:3] == [42, 40, 40]
    assert corpus_pipeline.run(spark, str(tmp_path)).agg({"length": "sum"}).first()[0] > 0


def test_an_empty_table_passes_through(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
