"""Toxicity, personal data, mixing, fingerprints and the pipeline. All rows, also addresses and keys, are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.llm.fingerprints import compared_with_edits
from changeflow.llm.mixture import mix_sources, mixing_weights
from changeflow.llm.personal_data import agreed, candidates, find_personal_data, personal_spans, redact
from changeflow.llm.toxicity import byte_grams, fold, score_toxicity, train_toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return [rng.choice(["the", "river", "stone", "walk", "green", "under", "seven", "table", "wind"]) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n)]


def toxic_corpus(n=900):
    rng, rows, labels = random.Random(2), [], []
    for k in range(n):
        text, toxic = prose(rng, rng.choice([8, 60, 200])), k % 4 == 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), "gronk" + rng.choice(["", "s", "ish", "head", "ery", "like"]))
        rows.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    return rows, labels


def test_held_out_toxic_texts_are_recognised(spark):
    rows, labels = toxic_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, truth)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "the gronkest river"), (-4, "wind " * 50000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(docs.union(odd), model).collect()}
    held_out = {r.doc_id for r in docs.where(fold("doc_id") == 0).collect()}
    wrong = [k for k, toxic in labels if k in held_out and (scores[k] >= 0.5) != bool(toxic)]
    assert len(held_out) > 100 and len(wrong) <= 2
    assert scores[-1] == scores[-2] < 0.5 and scores[-4] < 0.5 < scores[-3]


def test_ratios_belong_to_exact_ngrams(spark):
    rows = [(k, "gronk river" if k % 2 else "stone river") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = train_toxicity(docs, spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, toxic int")).ratios.value
    ratio = lambda word: ratios.of(next(byte_grams(pa.array([word])))[2])
    assert ratio("gronk")[4] > 1 and ratio("stone")[4] < -1 and abs(ratio("river")[4]) < 0.1
    same_remainder = next(byte_grams(pa.array(["gronk"])))[2][4:5] + 4_194_301 * 1000
    assert ratios.of(same_remainder)[0] == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).first().score < 0.5
    assert score_toxicity(docs.where("false"), model).count() == 0


def plain_spans(text):
    """The fixed patterns by plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(n - 9 * (n > 9) for n in (int(c) * (1 + i % 2) for i, c in enumerate(reversed(d)))) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_fixed_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "@", "@b", ".", ".c", "1", "25", "4111 1111 1111 1111", "+1", "-", " ", "é", "1.2.3.4", "=", "0" * 20, "٣", "("]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert personal_spans(text, {}) == plain_spans(text), text


def test_labelers_that_agree_are_trusted():
    patterns = [(0, (1, 1, 0, 1)), (0, (-1, -1, 0, 1)), (0, (1, 1, 0, -1)), (0, (-1, -1, 0, -1))]
    chances = agreed(patterns, np.array([400.0, 400.0, 390.0, 410.0]))  # the last labeler votes at random
    assert chances[patterns[0]] > 0.9 and chances[patterns[2]] > 0.7 and chances[patterns[3]] < 0.1 and chances[patterns[1]] < 0.3
    assert agreed([], np.array([])) == {}


def test_local_phone_numbers_are_voted_on():
    texts = ["call (212) 555-0100 now", "phone: 212.555.0100", "order 123456789012", "part 000000000000"]
    found = [candidates(t)[1] for t in texts]
    assert [t[w[0][1] : w[0][2]] for t, w in zip(texts, found)] == ["(212) 555-0100", "212.555.0100", "123456789012", "000000000000"]
    patterns = list(dict.fromkeys((w[0][0], w[0][3]) for w in found))
    chances = agreed(patterns, np.full(len(patterns), 100.0))
    assert [len(personal_spans(t, chances)) for t in texts] == [1, 1, 0, 0]
    assert candidates("version 1.212.555.0100 or 212.555.0100.7")[1] == []


def test_personal_data_is_found_and_redacted(spark):
    key = "0b96a8c8d79c4a5085c9"
    rows = [(1, f'write to ann@example.com, password = "{key}" now'), (2, None), (3, ""), (4, "call +1 (555) 555-0100"), (5, "order number: aaaaaaaaaaaaaaaaaaaaaaaa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit("clash"))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert found[1][0] == ("email", 9, 24) and found[1][1][0] == "secret" and found[2] == found[3] == found[5] == []
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean == {1: 'write to <EMAIL>, password = "<SECRET>" now', 2: None, 3: "", 4: "call <PHONE>", 5: rows[4][1]}
    assert find_personal_data(docs.where("false")).count() == 0


def test_mixture_meets_its_weights_and_keeps_all(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(prose(rng, 20)), "en", "large" if k % 10 else rng.choice(["small", None]), 0) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("budget", F.lit("clash"))
    mixed = mix_sources(docs, entropy=1.0, most_passes=2.5, block_tokens=500)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_at"]
    each = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), F.avg("mix_at").alias("at")).collect()}
    assert each["large"].n == each["large"].ids == 2700
    for name in ("small", None):
        assert each[name].n / each[name].ids == pytest.approx(2.5, abs=0.15) and each[name].at == pytest.approx(0.5, abs=0.05)
    weights, exponent = mixing_weights({"a": 900, "b": 100}, 0.9, 100.0)
    assert 0 < exponent < 1 and -sum(w * np.log2(w) for w in weights.values()) == pytest.approx(0.9)
    assert mix_sources(docs.where("false")).count() == 0


def test_texts_without_spaces_count_by_their_tokens(spark):
    rng = random.Random(14)
    chinese = lambda: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40))
    rows = [(k, chinese() if k % 2 else " ".join(prose(rng, 20)), "", "zh" if k % 2 else "en", 0) for k in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), entropy=1.0, most_passes=2.5, block_tokens=500)
    assert mixed.where("source = 'zh'").count() < 550


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.choice([40, 200]))) for _ in range(80)] + ["", None, "é", "a b"]
    ids = [k * 7 for k in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").withColumn("slice", F.lit("clash")).repartition(5)
    got = {r.doc_id: r for r in compared_with_edits(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        r = got[ids[k]]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited == 1.0) if edited == text else r.near_edited < 1 or len(text) < 10
    long = [got[ids[k]] for k in range(79)]
    # three quarters of the words are shared: a generalised Jaccard similarity of about 3/5
    assert np.mean([r.near_edited for r in long]) == pytest.approx(0.6, abs=0.05) and max(r.near_next for r in long) < 0.2
    assert got[ids[80]].fingerprint == got[ids[81]].fingerprint
    assert compared_with_edits(docs.where("false")).count() == 0


def test_one_row_of_each_class_stays(spark):
    rng = random.Random(10)
    one, two, three = (" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100)) for _ in range(3))
    rows = [(1, one), (1, one), (1, one + " more"), (2, one), (1, two), (None, three), (None, three), (None, three + " more"), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], DOCS)
    kept = [(r.doc_id, (r.text or "")[:500]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one[:500]), (1, two[:500]), (None, three[:500]), (4, ""), (4, ""), (None, "")], key=str)


def test_fingerprints_are_close_for_each_text(spark):
    rng = random.Random(13)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    off = []
    for r in compared_with_edits(docs).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        quarter = len(text) // 4
        one, other = set(text.split()), set((text[: len(text) - quarter] + after[:quarter]).split())
        off.append(r.near_edited - len(one & other) / len(one | other))
    assert np.sqrt(np.mean(np.square(off))) < 0.08 and np.abs(off).max() < 0.3


def test_pipeline_stages_take_effect(spark, tmp_path):
    rows, labels = toxic_corpus(600)
    rng = random.Random(9)
    base = " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(100))
    rows += [(1000, base), (1001, base), (1002, base + " more"), (1003, "mail bob@example.com"), (1004, None), (1005, "")]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in rows], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == before.columns and docs.count() > 0, name
        ids = {r.doc_id for r in docs.collect()}
        if name == "toxicity":
            assert len(ids & {k for k, toxic in labels if toxic}) < 10 and len(ids & {k for k, toxic in labels if not toxic}) > 440
        if name == "near_duplicates":
            assert 1000 in ids and not ids & {1001, 1002} and {1004, 1005} <= ids
        if name == "personal_data":
            assert "<EMAIL>" in docs.where("doc_id = 1003").first().text
        if name == "mixture":
            assert ids == {r.doc_id for r in before.collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == ids


def test_columns_with_equal_names_are_replaced_or_kept(spark):
    rows = [(k, f"gronk river {k}" if k % 2 else f"stone river {k} walks by the green table", "en", f"s{k % 2}", 0) for k in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    model = train_toxicity(docs, spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, toxic int"))
    scored = score_toxicity(score_toxicity(docs, model), model)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score between 0 and 1").count() == 60
    found = find_personal_data(find_personal_data(docs))
    assert found.columns == [*docs.columns, "personal_data"] and found.count() == 60
    mixed = mix_sources(mix_sources(docs))
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_at"] and mixed.count() >= 60
    named = docs.withColumns({"_id": F.lit(1), "_key": F.lit("x"), "_text_key": F.lit(2), "class_key": F.lit(3)})
    kept = corpus_pipeline.keep_one_of_each(spark, named.union(named), "")
    assert kept.columns == named.columns and kept.select("doc_id").distinct().count() == kept.count()


def test_many_short_texts_are_handled_a_part_at_a_time():
    import pyarrow as pa

    from changeflow.llm import toxicity

    texts = pa.array([f"word{k}" for k in range(2500)])
    parts = [(first, n) for first, n, *_ in toxicity.byte_grams(texts)]
    assert parts == [(0, 1000), (1000, 1000), (2000, 500)]
