"""Learnt operators: held-out accuracy, exact strict patterns, exact token round trips."""

import os
import time
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricewatch.llm.boosting import BoostedTrees
from pricewatch.llm.personal_data import document_personal_data, fit_selector, luhn, personal_data, strict_spans
from pricewatch.llm.quality import document_quality, isotonic, quality_scores
from pricewatch.llm.token_output import (WordEncoder, compress, default_tokenizer, document_tokens, expand,
                                         expansion_lengths, read_range, tokenized, write_tokens, SHARD_SCHEMA)
from pricewatch.llm.toxicity import document_severity, fit_ordinal, fit_severity, graded_labels, score_severity


def table(spark, scale, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_toxicity_on_rows_it_has_not_seen(spark):
    docs, labels = table(spark, "sf0.1", "documents"), table(spark, "sf0.1", "labels")
    grades = graded_labels(spark, folder("sf0.1"))
    model = fit_severity(docs, grades.where("doc_id % 4 != 0"))
    rows = score_severity(docs.where("doc_id % 4 = 0"), model).join(labels.withColumnRenamed("toxic", "label"), "doc_id") \
        .select("toxic", "label").collect()
    caught = [r.toxic for r in rows if r.label == 1]
    spared = [not r.toxic for r in rows if r.label == 0]
    assert np.mean(caught) > 0.75 and np.mean(spared) > 0.99


def test_ordinal_weights_serve_all_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3)) < 0.4
    grades = np.digitize(x @ [2.0, 4.0, 0.0] + rng.logistic(0, 0.3, 3000), [1.0, 3.5])
    rows, columns = np.nonzero(x)
    weights, thresholds = fit_ordinal(rows, columns, grades, 3)
    assert weights[1] > weights[0] > 1 > abs(weights[2]) and thresholds[0] < thresholds[1]


def test_severity_rises_with_toxic_words(spark):
    # Made-up texts: "vile" and "foul" stand in for toxic words, of which labelled texts hold one or four.
    rng = np.random.default_rng(1)
    clean = [f"word{i}" for i in range(300)]

    def text(size, toxic):
        return " ".join([*rng.choice(clean, size - toxic), *rng.choice(["vile", "foul", "rotten", "filthy"], toxic, replace=False)])

    rows = [(i, text(40, 0), 0) for i in range(200)]
    rows += [(200 + i, text(40, 4 if i % 3 == 0 else 1), 1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(docs.drop("grade"), docs.select("doc_id", "grade"))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    tests = spark.createDataFrame([(0, "word1 word2"), (1, "word1 vile"), (2, "vile foul rotten filthy"),
                                   (3, "word1 word2 " * 400_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_severity(tests, model).collect()}
    assert got[0].severity < got[1].severity < got[2].severity and got[2].toxic
    assert not got[0].toxic and not got[3].toxic


def test_toxicity_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (2, "", 2.0), (None, "you é " * 9, 3.0)],
                                 "doc_id long, text string, severity double")
    got = score_severity(docs, fit_severity(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, grade int")))
    assert got.count() == 4 and got.where("toxic").count() == 0 and got.columns[-2:] == ["severity", "toxic"]
    assert score_severity(docs.limit(0), fit_severity(docs.limit(0), graded_labels(spark, folder("sf0.001")))).count() == 0


def test_quality_on_the_held_out_third(spark):
    rows = document_quality(spark, folder("sf0.1")).join(table(spark, "sf0.1", "labels"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows if r.held_out]) > 0.95


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate([None, "", " ", "a", "\n\n", "é" * 500, "x y z"])] +
                                 [(None, "x", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(0, 1), (3, 0), (5, None)], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, labels).collect())
    assert {r.score for r in quality_scores(docs, labels.where("label = 1")).collect()} == {1.0}
    assert quality_scores(docs.limit(0), labels).count() == 0
    x, y = isotonic(np.array([1., 2, 3, 4]), np.array([0., 1, 0, 1]), np.ones(4))
    assert x.tolist() == [1, 2.5, 4] and y.tolist() == [0, 0.5, 1]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            keep = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if keep:
                found.append((m.start(), place, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(3)
    pieces = ["a@b.c", "@", ".", "-", "x.y@", "d.e", "_", " ", "+49 ", "(30) ", "1234567", "255.1.2.3", "4111 1111 1111 1111",
              "0", "00", "é", "+", "a", "999.1.1.1", "5500-0000-0000-0004"]  # made-up data
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert strict_spans(text) == plain_spans(text), text


def test_personal_data(spark):
    docs = {r.doc_id: r.text or "" for r in table(spark, "sf0.01", "documents").collect()}
    rows = document_personal_data(spark, folder("sf0.01")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        spans = plain_spans(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in spans) for k in PATTERNS]
        assert {f"{k}:{s}:{e}" for s, e, k in spans} <= set(r.spans.split(","))
    odd = spark.createDataFrame([(None, None, "c"), (1, "", "c"), (1, "", "c")], "doc_id long, text string, spans string")
    assert [r.spans for r in personal_data(odd).collect()] == [[], [], []]


def test_numbers_that_follow_each_other(spark):
    cases = [("pay by visa 4539 1488 0343 6467 12/27", ["card:4539 1488 0343 6467"]),  # made-up data
             ("phone 555-123-4567 555-987-6543", ["phone:555-123-4567", "phone:555-987-6543"]),
             ("call 555-123-4567 now", ["phone:555-123-4567"])]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for r in personal_data(df, fit_selector(table(spark, "sf0.1", "documents"))).collect():
        text, found = cases[r.doc_id]
        assert [f"{s.kind}:{text[s.start:s.end]}" for s in r.spans] == found


def test_selector_learns_from_every_text(spark):
    # Made-up data: of many texts only a few hold numbers, and these come last in the order of hashed ids.
    texts = spark.range(12_000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"))).alias("no"))
    numbers = F.when(F.col("no") % 2 == 0, F.concat(F.lit("call +49 30 1234"), F.col("no"))).otherwise(
        F.concat(F.lit("order id 1234-"), F.col("no")))
    docs = texts.select("doc_id", F.when(F.col("no") > 11_000, numbers).otherwise("no numbers").alias("text"))
    selector = fit_selector(docs)
    odd = spark.createDataFrame([(1, "call 0049 30 123411"), (2, "order id 1234-11")], "doc_id long, text string")
    assert selector is not None and [len(r.spans) for r in personal_data(odd, selector).orderBy("doc_id").collect()] == [1, 0]


def test_trees_fit_tables_like_arrays(spark):
    x = np.random.default_rng(2).integers(0, 16, (600, 3))
    y = (x[:, 0] + x[:, 2] > 14).astype(float)
    n = np.arange(600) % 3 + 1
    rows = spark.createDataFrame([(a, bool(b), int(c)) for a, b, c in zip(x.tolist(), y, n)], "features array<tinyint>, label boolean, n long")
    found = BoostedTrees(trees=4).fit_table(rows.repartition(5), float((y * n).sum() / n.sum()))
    plain = BoostedTrees(trees=4).fit(np.repeat(x, n, axis=0), np.repeat(y, n))
    assert (found.predict(x) == plain.predict(x)).all()


def test_time_grows_with_the_length_of_a_text(spark):
    docs = spark.createDataFrame([(1, "call 555-123-4567 or 4539 1488 0343 6467, +1 555 123 4567; " * 20_000)],  # made-up data
                                 "doc_id long, text string")  # 1.2 million characters
    began = time.monotonic()
    spans = personal_data(docs, fit_selector(table(spark, "sf0.01", "documents"))).first().spans
    assert len(spans) >= 40_000 and time.monotonic() - began < 90


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).integers(0, 16, (4000, 3))
    y = ((x[:, 0] > 7) ^ (x[:, 1] > 3)).astype(float)
    model = BoostedTrees().fit(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_grammar_round_trip():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0), np.ones(1), np.ones(1001), rng.integers(0, 9, 20000), np.tile(rng.integers(0, 100, 50), 400)):
        symbols, rules = compress(ids.astype(np.uint32), 100)
        assert (expand(symbols, rules, 100) == ids).all()
        shard = {"symbols": symbols.tobytes(), "rules": rules.ravel(), "expansions": expansion_lengths(rules, 100)}
        for a, b in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids) // 2 + 1)):
            assert (read_range(shard, a, min(b, len(ids)), 100) == ids[a:b]).all()
    assert len(symbols) < 200


def check_tokens(rows, texts):
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    rows = sorted(rows, key=lambda r: r.start)
    assert len(rows) == len(texts)
    for r, (i, text) in zip(rows, texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes())), i
        start += len(ids)


def test_tokens_equal_plain_encoding(spark):
    check_tokens(document_tokens(spark, folder("sf0.01")).collect(),
                 sorted((r.doc_id, r.text) for r in table(spark, "sf0.01", "documents").collect()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(name):
    encoder = WordEncoder(os.path.join(os.path.dirname(default_tokenizer()), name))
    assert encoder.by_word == name.startswith("word")
    parts = ["a", "B", "É", "é", "\u0301", "'s", "'RE", " ", "\t", "\n", "\x1c", "\x85", "\xa0", "Σ", "İ", "ß", "÷", "12", "½",
             "_", "...", "’", "<|endoftext|>", "<|ENDOFTEXT|>", "中", "ǅ", "\u212a", "\x00", "🙂", "ª", "ж", "the", "cat", "T\u0308"]
    choose = random.Random(5)
    for _ in range(5000):
        text = "".join(choose.choices(parts, k=choose.randrange(10)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_tokens_odd_rows(spark):
    texts = [(None, "x"), (1, None), (2, "It's\tA\r\n\n ÉΣ  ΑΣ b c é ́ <|endoftext|> q 12'll"), (3, ""), (3, "z"),
             (4, "ab " * 40000)]
    df = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, start int")
    check_tokens(tokenized(df.repartition(3), default_tokenizer()).collect(), texts)
    assert tokenized(df.limit(0), default_tokenizer()).count() == 0


def test_stages_with_null_and_repeated_ids(spark):
    passage = next(r.text for r in table(spark, "sf0.001", "benchmark").collect() if len((r.text or "").split()) > 12)
    clean = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(6)]
    columns = "doc_id long, source string, text string"
    stages = dict(corpus_pipeline.STAGES)

    def run(stage, rows):
        found = stages[stage](spark, spark.createDataFrame(rows, columns), folder("sf0.001"))
        return sorted((tuple(r) for r in found.collect()), key=str)

    rows = [(None, "a", clean[0]), (None, "a", clean[1]), (2, "a", clean[2]), (2, "a", clean[2]), (2, "a", clean[3]),
            (None, "a", clean[4]), (7, "a", clean[4]), (5, "a", clean[4])]
    once = sorted([*rows[:3], rows[4], rows[7]], key=str)
    assert run("near duplicates", rows) == once
    assert run("benchmark decontamination", [*rows, (None, "a", passage), (2, "a", passage)]) == sorted(rows, key=str)
    assert set(run("source mixing", rows)) == set(rows)
    assert len(run("source mixing", rows)) == 1.5 * len(rows)
    assert run("toxicity", rows) == sorted(rows, key=str)
    assert len(run("token ids", rows)) == len(rows)


def test_pipeline(spark):
    docs = table(spark, "sf0.01", "documents")
    sizes, kept = [docs.count()], docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder("sf0.01"))
        assert kept.columns == docs.columns
        sizes.append(kept.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0]
    assert corpus_pipeline.run(spark, folder("sf0.01")).count() > 0
