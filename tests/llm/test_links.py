"""Near duplicates of vectors and texts, against comparing all pairs. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm.groups import components
from changeflow.llm.repeated_passages import repeated_passages
from changeflow.llm.similar_texts import similar_texts
from changeflow.llm.vectors import near_duplicate_vectors


def classes(n, linked):
    root = list(range(n))
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200}


@pytest.mark.parametrize("block_rows", [8192, 16])
def test_vectors_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 24))
    rows = []
    for k in range(150):
        v = base[k % 12] + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.2, 0.3])
        rows.append((k, [float(x) for x in v.astype(np.float32)], int(k % 3) if k % 17 else None))
    rows += [(150, [0.0] * 24, 1), (151, None, 1), (152, [None] * 24, 1), (153, [float("nan")] * 24, 1), (154, [1.0, 2.0], 1), (155, [1.0, 2.0], 1), (156, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("vector", F.lit("clash"))
    found = {r.vec_id: r for r in near_duplicate_vectors(table, block_rows=block_rows).collect()}
    linked = [(154, 155)]
    for i in range(150):
        for j in range(i):
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if rows[i][2] is not None and rows[i][2] == rows[j][2] and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                linked.append((i, j))
    assert len(linked) > 100
    root = classes(len(rows), linked)
    for k in range(len(rows)):
        assert found[k].n_links == sum(k in pair for pair in linked)
        assert (found[k].component_id, found[k].kept) == (root[k], root[k] == k)


def test_vectors_with_repeated_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (None, [0.0, 1.0], 1)], schema)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect())
    assert got == [(0, 0, None), (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("block_rows,bucket_rows", [(2000, 500), (7, 5)])
def test_texts_match_all_pairs(spark, block_rows, bucket_rows):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, rng.choice([30, 80, 300]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "  \n", "one two", "One  two", "x", words(rng, 1)[0] * 5000, " ".join(words(rng, 20000))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit(1))
    found = {r.doc_id: r for r in similar_texts(table, block_rows=block_rows, bucket_rows=bucket_rows).collect()}
    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = classes(len(texts), linked)
    assert [found[k].class_id for k in range(len(texts))] == root
    assert [found[k].n_links for k in range(len(texts))] == [sum(k in pair for pair in linked) for k in range(len(texts))]


def test_texts_with_repeated_ids_and_none(spark):
    schema = "doc_id long, text string"
    long = " ".join(words(random.Random(1), 60))
    table = spark.createDataFrame([(4, long), (4, long), (4, "other"), (9, long), (None, "alone")], schema)
    got = sorted((r.doc_id or 0, r.n_links, r.class_id) for r in similar_texts(table).collect())
    assert got == [(0, 0, None), (4, 0, 4), (4, 2, 4), (4, 2, 4), (9, 2, 4)]
    assert similar_texts(spark.createDataFrame([], schema)).count() == 0


def test_similar_texts_without_ids_are_linked(spark):
    base = " ".join(words(random.Random(2), 100))
    table = spark.createDataFrame([(None, base), (None, base + " more"), (3, "other")], "doc_id long, text string")
    assert sorted(r.n_links for r in similar_texts(table).collect()) == [0, 1, 1]


def test_shared_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    passage, line = words(rng, 60), words(rng, 12)
    rows = []
    for k in range(40):
        body = words(rng, rng.choice([60, 400]))
        at = rng.randrange(len(body))
        part = passage if k % 4 == 0 else line if k % 4 == 1 else []
        rows.append((k, " ".join(body[:at] + part + body[at:]), at))
    rows += [(40, None, 0), (41, "", 0), (42, "same " * 500, 0), (None, "short text", 0), (43, "\n".join(passage).upper(), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, at long")
    found = repeated_passages(table).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == {*range(0, 40, 4), 43}
    at = dict((k, a) for k, _, a in rows)
    for r in found:
        assert r.other_id < r.doc_id and r.first_word <= at[r.doc_id] + 2 and r.first_word + r.n_words >= at[r.doc_id] + 58
    assert repeated_passages(table.where("false")).count() == 0


def test_shared_lines_shorter_than_a_passage_are_not_reported(spark):
    rng = random.Random(11)
    rows = []
    for k in range(60):
        line = words(rng, 30 + k % 16)
        for i in (2 * k, 2 * k + 1):
            rows.append((i, " ".join(words(rng, 90) + line + words(rng, 90))))
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_short_passages_with_a_changed_word_are_found(spark):
    rng = random.Random(12)
    rows, n = [], 150
    for k in range(n):
        passage = words(rng, 52 + k % 19)
        changed = [*passage[: len(passage) // 2], "changed", *passage[len(passage) // 2 + 1 :]]
        rows += [(2 * k, " ".join(words(rng, 90) + passage + words(rng, 90))), (2 * k + 1, " ".join(words(rng, 70) + changed + words(rng, 90)))]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) >= 0.98 * n
    for k, r in found.items():
        assert r.other_id == k - 1 and (r.first_word, r.n_words) == (70, 52 + k // 2 % 19)


def test_shared_min_hashes_of_all_functions_come_from_one_reading(spark):
    from changeflow.llm import repeated_passages

    common = " ".join(f"w{k}" for k in range(50))  # one run of 50 words: one min-hash for each function
    docs = spark.createDataFrame([(1, common), (2, common), (3, " ".join(f"v{k}" for k in range(50)))], "doc_id bigint, text string")
    assert [r.n for r in repeated_passages._several(docs, 46).collect()] == [2] * repeated_passages.FUNCTIONS
