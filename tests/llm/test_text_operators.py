"""Operators on document tables against brute-force versions, on small and odd rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apportion.llm import mixing, near_dedup, packing, quality_classifier, quality_rules, substring_dedup, token_counts
from apportion.llm.bpe import PieceTable, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, score string, `task` string, start int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeated rows, nulls, blanks, one long text, other scripts."""
    rng = random.Random(4)
    base = [sentence(rng, rng.randrange(30, 160)) for _ in range(60)]
    passage = sentence(rng, 60)
    out = base + [base[0]] * 9 + [b.upper() for b in base[1:4]]
    for _ in range(25):  # near copies of one text, some of them just too far apart
        copy = words_of(base[5])
        for _ in range(rng.randrange(1, 12)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
        out.append(" ".join(copy))
    out += [f"{sentence(rng, 40)}\n{passage}\t{sentence(rng, 30)}" for _ in range(6)]
    out += [None, None, "", "  \n\t ", "one", "one", "One two", "a b c\nx\n\nx\nx", "日本語 の テキスト ünï cödé",
            sentence(rng, 9000), " ".join(["same"] * 90), "<|endoftext|> inside", "\x1c odd \x85 blanks"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", 0, "x", None, "t", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-3:], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def run_all(df):
    spark = df.sparkSession
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    return {
        "rules": quality_rules.judge(df), "tokens": token_counts.count_tokens(df, default_tokenizer()),
        "near": near_dedup.near_duplicates(df), "cut": substring_dedup.remove_repeated_passages(df),
        "mix": mixing.mix_sources(df), "pack": packing.pack_documents(df, default_tokenizer()),
        "score": quality_classifier.score_quality(df, labels),
    }


def test_empty_tables_give_empty_results(empty):
    assert {name: df.count() for name, df in run_all(empty).items()} == dict.fromkeys(
        ("rules", "tokens", "near", "cut", "mix", "pack", "score"), 0)


def test_rows_and_other_columns_are_carried_along(docs):
    n = docs.count()
    for name, df in run_all(docs).items():
        if name not in ("mix", "pack"):
            assert df.count() == n, name
        if name != "pack":
            assert {"doc_id", "source", "id", "task", "start"} <= set(df.columns), name
            assert df.where("id <> 'x' or task <> 't'").count() == 0, name


def test_quality_measures(docs, texts):
    for row in quality_rules.judge(docs).select("doc_id", "quality.*").collect():
        text = texts[row.doc_id] or ""
        words = words_of(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        at = defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i : i + 3])].append(i)
        repeated = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_verdicts(spark):
    rng = random.Random(3)
    varied = " ".join(f"{rng.choice(['the', 'of', 'and'])} {sentence(rng, 2)}" for _ in range(40))
    rows = [(varied, True), (" | ".join(f"cell{i}" for i in range(80)), False),
            (" ".join(f"{w}***" for w in varied.split()), False), ("word " * 20, False), (None, False)]
    got = quality_rules.judge(spark.createDataFrame(rows, "text string, want boolean"))
    assert got.where("quality.kept <> want").count() == 0


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(default_tokenizer())
    for row in token_counts.count_tokens(docs, default_tokenizer()).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert row.over_limit == (row.n_tokens > 512)


def test_pieces_encode_like_whole_texts():
    rng = random.Random(1)
    text = open(default_tokenizer(), encoding="utf-8").read()
    library, table = Tokenizer.from_str(text), PieceTable(text, ["the", " of"])
    texts = ["".join(rng.choice(" \n\t abst'drevlmDT12.,!é€中") for _ in range(rng.randrange(25))) for _ in range(4000)]
    got = [ids.tolist() for run in table.encode(pa.array(texts)) for ids in run.ids()]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("window", [35, 8])
def test_repeated_passages(docs, texts, window):
    rows = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, window).collect()}
    # Every row counts as text of its own, also the rows that are in the table twice.
    all_ids = [r.doc_id for r in docs.select("doc_id").collect()]
    count = Counter(tuple(w[j : j + window]) for i in all_ids for w in [words_of(texts[i])] for j in range(len(w) - window + 1))
    for i, row in rows.items():
        words = words_of(texts[i])
        kept = [True] * len(words)
        for j in range(len(words) - window + 1):
            if count[tuple(words[j : j + window])] > 1:
                kept[j : j + window] = [False] * window
        assert (row.n_words, row.n_removed) == (len(words), kept.count(False))
        assert words_of(row.text) == [w for w, k in zip(words, kept) if k]
        if all(kept):
            assert row.text == texts[i]


def test_a_common_notice_is_spread_over_blocks(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 500)
    rng = random.Random(6)
    notice = sentence(rng, 30)
    rows = [(i, f"{sentence(rng, 20, 10**6)} {notice} {sentence(rng, 20, 10**6)}") for i in range(600)]
    indexed = substring_dedup.index_passages(spark.createDataFrame(rows, "_id long, _text string"), 40)
    sizes = [r[1] // 8 for r in indexed.groupBy("block").agg(F.sum(F.octet_length("windows"))).collect()]
    assert sum(sizes) == 600 * 36 and max(sizes) < 700
    # Divided blocks find the same repeats.
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 100)
    test_repeated_passages(docs, texts, 8)


def test_factors_cover_every_window_found_elsewhere():
    random = np.random.default_rng(1)
    for n in (0, 1, *random.integers(2, 40, 300)):
        windows = random.integers(0, random.integers(1, 30), n).astype(np.uint64)
        passage = np.sort(random.integers(0, 5, n))
        covered = [i for a, b in zip(*substring_dedup._factors(windows, passage)) for i in range(a, b + 1)]
        assert covered == [i for i in range(n) if (windows == windows[i]).sum() > 1]
    # Two equal passages are one factor each.
    first, last = substring_dedup._factors(np.tile(np.arange(5, dtype=np.uint64), 2), np.repeat([0, 1], 5))
    assert (first.tolist(), last.tolist()) == ([0, 5], [4, 9])


@pytest.mark.parametrize("words,tile", [(2, 4096), (5, 4096), (2, 8)])
def test_components_of_near_duplicates(docs, texts, words, tile, monkeypatch):
    monkeypatch.setattr(near_dedup, "BUCKET_TEXTS", tile)
    monkeypatch.setattr(near_dedup, "FAMILY_SHINGLES", near_dedup.FAMILY_SHINGLES if tile > 8 else 600)
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    parent = list(range(len(sets)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    for row in near_dedup.near_duplicates(docs, words).collect():
        want = root(row.doc_id)
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want, want == row.doc_id)


def test_rows_without_a_key_are_kept_unlinked(spark):
    rows = [(None, "a b c d e f"), (None, None), (1, "a b c d e f"), (2, "a b c d e f")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (None, "a b c d e f", None, None, True), (None, None, None, None, True),
        (1, "a b c d e f", 2, 1, True), (2, "a b c d e f", 2, 1, False)], key=str)


def test_needed_matches_keep_similar_pairs():
    rng = np.random.default_rng(0)
    equal = rng.random((20_000, near_dedup.HASHES)) < 0.8
    alive = np.ones(len(equal), bool)
    for k, least in enumerate(near_dedup.needed_matches(0.8)):
        alive &= equal[:, : (k + 1) * near_dedup.BATCH].sum(1) >= least
    assert alive.all()


def test_packing_is_an_exact_cover(docs, texts):
    library = Tokenizer.from_file(default_tokenizer())
    pieces = packing.pack_documents(docs, default_tokenizer(), window=64).toPandas()
    want = Counter()
    for i in [r.doc_id for r in docs.select("doc_id").collect()]:
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        want.update((i, at, x) for at, x in enumerate(ids))
    got = Counter((p.doc_id, p.start + j, int(x)) for p in pieces.itertuples() for j, x in enumerate(np.frombuffer(p.ids, "<u4")))
    assert got == want
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
        assert rows["length"].sum() <= 64
    assert pieces["length"].sum() > 0.99 * 64 * (pieces["sequence_id"].nunique() - 1)


def test_windows_hold_related_texts(spark):
    topics = [[f"topic{t}word{i}" for i in range(30)] for t in range(4)]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=20))) for i in range(80)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), window=512)
    mixed = pieces.groupBy("sequence_id").agg(F.countDistinct(F.col("doc_id") % 4).alias("n"))
    assert mixed.agg(F.avg("n")).first()[0] < 2


def test_related_texts_meet_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 12_000)
    rng = random.Random(5)
    topics = [[f"topic{t}word{i}" for i in range(30)] for t in range(40)]
    rows = [(i, " ".join(rng.choices(topics[i % 40], k=40))) for i in range(1600)]
    copied = rows + [(2000 + i, rows[0][1]) for i in range(200)]
    pieces = packing.pack_documents(spark.createDataFrame(copied, "doc_id long, text string"), default_tokenizer(), window=2048)
    pieces = pieces.select("doc_id", "length", "sequence_id").toPandas()
    assert pieces["length"].sum() > 0 and pieces["doc_id"].nunique() == len(copied)
    # A text's window holds others of its topic; by chance it would be one in forty.
    pieces = pieces.drop_duplicates(["doc_id", "sequence_id"])
    texts = pieces[pieces["doc_id"] < 2000]
    met = texts.merge(texts, on="sequence_id").query("doc_id_x != doc_id_y")
    assert (met["doc_id_x"] % 40 == met["doc_id_y"] % 40).mean() > 0.5
    # Copies of one text are spread over the shards.
    assert pieces[pieces["doc_id"] >= 2000].groupby("sequence_id").size().max() < 40


def test_telling_words_are_counted_over_all_texts(spark):
    # More than 64 MB of text, in which each rare word stands in six texts and each own word in one.
    words = F.lit("common " * 5000), F.lit("rare"), F.col("id") % 400, F.lit(" own"), F.col("id")
    rows = spark.range(2400).select(F.concat(*[w.cast("string") for w in words]).alias("text"))
    words, rank = packing.telling_words(rows, 2400, 1200)
    assert len(words) == 401 and sorted(rank) == list(range(401))


def test_files_are_dealt_by_counts_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 2000)
    # A topic's 40 texts fit in a partition; those with nothing else in common can fill five.
    rows = [(i, f"common topic{i % 50} own{i}") for i in range(2000)] + [(i, f"common own{i}") for i in range(2000, 4017)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer())
    pieces = pieces.select("doc_id", F.shiftright("sequence_id", 32).alias("part")).distinct().toPandas()
    assert len(pieces) == 4017
    topics, others = pieces[pieces["doc_id"] < 2000], pieces[pieces["doc_id"] >= 2000]
    assert topics.groupby(topics["doc_id"] % 50)["part"].nunique().max() == 1
    assert others.groupby("part").size().between(300, 500).all()


def test_mix_reaches_target_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 9, "large" if i % 10 else "small") for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, {"large": 1.0, "small": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 10_000) < 500 and abs(counts["large"] - 10_000) < 500
    copies = mixed.where("source = 'small'").groupBy("doc_id").count()
    shares = {r["count"]: r["n"] / 2000 for r in copies.groupBy("count").agg(F.count("*").alias("n")).collect()}
    assert abs(shares[5] - 0.1755) < 0.03  # Poisson with mean 5
    again = mixing.mix_sources(table.repartition(3), {"large": 1.0, "small": 1.0})
    assert mixed.exceptAll(again).count() == 0 and again.exceptAll(mixed).count() == 0
    order = [r.doc_id for r in mixed.select("doc_id").limit(50).collect()]
    assert order != sorted(order)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(9)
    good, bad = ([f"{k}{i}" for i in range(60)] for k in "gb")
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad, k=40)), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, want int")
    labels = table.where("doc_id < 400").select("doc_id", F.col("want").alias("quality"))
    scored = quality_classifier.score_quality(table, labels).where("doc_id >= 400")
    assert scored.where("predicted = want").count() >= 195
    assert scored.where("score < 0 or score > 1 or score is null").count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"\n a  b {passage} c"), (2, f"{passage}"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.document_repeats(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (43, 40, digest("a b c")), 2: (40, 40, digest("")), 3: (0, 0, digest(""))}
