"""Token files, packing and archives come back exactly. All rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import sys
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.packing import pack_documents, sequences
from changeflow.llm.token_files import TokenFile, pack, read_token_files, unpack, write_token_files
from changeflow.llm.tokens import Encoder, encoder, forget_encoders, tokenizer_file
from changeflow.llm.web_archive import read_archives, write_archives
from changeflow.session import new_work_dir

PIECES = ["a", "Bc", " ", "  ", "\n", "\t", "'s", "1", "22", "é", "é.", "..", "œ", "ª", "́", " ", "<|endoftext|>", "\x1c", "\x00", "ß", "Σ", "İ", "#", "東京"]


def texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)] + [None, "", "long " * 70000, "x" * 5000]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(file):
    encoder, plain = Encoder(tokenizer_file(file)), Tokenizer.from_file(tokenizer_file(file))
    for text in filter(None, texts(3000)):
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text[:50]


def test_encoder_takes_little_memory_for_many_words():
    file, letters = "byte_bpe_50k.json", "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(letters[k // 26**n % 26] for n in range(4)) + end for k in range(400_000) for end in ("", "!", ".,;")]
    ids_of, plain = encoder(tokenizer_file(file)), Tokenizer.from_file(tokenizer_file(file))
    for low in range(0, len(words), 1000):
        ids = ids_of.encode(text := " ".join(words[low : low + 1000]))
        if low % 100_000 == 0:
            assert ids == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    held = [*ids_of.items(), *ids_of.older.items()]
    assert sum(sys.getsizeof(x) for pair in held for x in pair) + sum(map(sys.getsizeof, (ids_of, ids_of.older))) < 100_000_000
    freed = weakref.ref(ids_of)
    del ids_of, held
    forget_encoders()
    assert freed() is None


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 31])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype("<u4")
    assert len(pack(ids, bits)) == -(-1001 * bits // 8)
    assert (unpack(pack(ids, bits), bits, 1001) == ids).all()


def test_token_files_round_trip(spark):
    encoder = Encoder(tokenizer_file("word_bpe_49k.json"))
    rows = [(k * 3 % 1000, t) for k, t in enumerate(texts(300))] + [(None, "null id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(5)
    files = write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    expected = sorted(((-1 if k is None else k, t or "") for k, t in rows))
    start = 0
    for r, (doc_id, text) in zip(got, expected, strict=True):
        ids = encoder.encode(text) + (1).to_bytes(4, "little")
        assert (r.doc_id if r.doc_id is not None else -1, r.start, r.n_tokens, bytes(r.ids)) == (doc_id, start, len(ids) // 4, ids)
        start += r.n_tokens
    one = files.orderBy(F.desc("n_ids")).first()
    file = TokenFile(one.file)
    whole = file.ids(0, file.n_ids)
    assert len(whole) == one.n_ids > 65_536 and (file.ids(65_000, 66_000) == whole[65_000:66_000]).all()
    empty = write_token_files(docs.where("false"), new_work_dir(spark, "none"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_files(empty).count() == 0


def test_packing_keeps_every_id_once(spark):
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    rows = list(enumerate(texts(200, 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(4)
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=64)
    found: dict[int, list] = {}
    for r in pieces.collect():
        found.setdefault(r.doc_id, []).append(r)
    for doc_id, text in rows:
        own = sorted(found[doc_id], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == encoder.encode(text or "") + bytes(4)
        assert sum(r.length for r in own) == own[0].doc_tokens
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(pieces, 64).collect()}
    assert sorted(whole) == list(range(len(whole))) and all(len(whole[k]) == 256 for k in range(len(whole) - 1))
    for r in pieces.collect():
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert pack_documents(docs.where("false"), tokenizer_file("byte_bpe_50k.json"), end_id=0).count() == 0


@pytest.mark.parametrize("least", [0, 10])
def test_archives_round_trip(spark, least):
    bodies = ["<p>one</p>\r\n\r\nWARC/1.1\r\n", "<p>one</p>\r\n\r\nWARC/1.1\r\n", "é" * 50_000, "", None, "short", "short", "unique page"]
    rows = [(10 - k, f"http://example.com/{k}\r\nx: y", b) for k, b in enumerate(bodies)] + [(None, None, "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    folder = new_work_dir(spark, "archives")
    write_archives(pages, folder, least_bytes=least)
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, body in rows:
        data = (body or "").encode()
        same = [k for k, _, b in rows if (b or "") == (body or "") and k is not None]
        first = min(same) if len(data) >= least else page_id
        r = got[page_id]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.payload is None if first != page_id else bytes(r.payload) == data
