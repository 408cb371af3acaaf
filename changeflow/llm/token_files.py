"""Token ids in compact binary files with random access.

Every id takes the fewest bits that the vocabulary needs. Ids lie in blocks of equal
length, so that numpy unpacks many at once and any range can be read alone.

Layout of a file, all numbers little-endian::

    blocks      BLOCK ids each (the last may have fewer), packed from the lowest bit on
    documents   for each: doc_id (int64, -2**63 for null), ids before it in this file (int64)
    offsets     where each block starts in the file (int64)
    trailer     documents, ids, blocks, bits of an id (int64 each), b"TOKENS01"
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import shared_files
from changeflow.llm.staging import staged
from changeflow.llm.tokens import encoder, tokenizer_file
from changeflow.session import new_work_dir

#: Ids of one block; a multiple of eight, so that blocks end with a whole byte.
BLOCK = 65_536
MAGIC = b"TOKENS01"
NO_ID = -(2**63)
#: Ids unpacked at once when a whole file is read.
READ = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` of each id, one after another."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what :func:`pack` made."""
    flat = np.frombuffer(data, np.uint8)
    out = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        out[:, : bits // 8] = flat[: count * bits // 8].reshape(count, -1)
    else:
        each = np.unpackbits(flat, count=count * bits, bitorder="little").reshape(count, bits)
        packed = np.packbits(each, axis=1, bitorder="little")
        out[:, : packed.shape[1]] = packed
    return out.view("<u4").ravel()


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        self.file = shared_files.read(path)
        end = self.file.size()
        trailer = self.file.read_at(40, end - 40)
        if trailer[32:] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        documents, self.n_ids, blocks, self.bits = map(int, np.frombuffer(trailer[:32], "<i8"))
        index = np.frombuffer(self.file.read_at(16 * documents + 8 * blocks, end - 40 - 16 * documents - 8 * blocks), "<i8")
        self.doc_ids, self.starts, self.offsets = index[: 2 * documents : 2], np.append(index[1 : 2 * documents : 2], self.n_ids), index[2 * documents :]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, reading only their blocks."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        low = int(self.offsets[first])
        count = min(self.n_ids, (last + 1) * BLOCK) - first * BLOCK
        data = self.file.read_at((count * self.bits + 7) // 8, low)
        return unpack(data, self.bits, count)[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts in ascending id order and write their ids under ``folder``.

    ``end_id`` follows every document; a null text counts as empty, null ids come
    first, and rows with equal ids follow each other, by text. Returns the list of files: ``file``,
    ``part`` (their order), ``n_documents``, ``n_ids`` and ``start`` (ids in the files before).

    A task that is repeated writes another file. The list names those of tasks that
    succeeded, so read files by the list and not by the folder's content.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = staged(ordered.mapInArrow(_writer(folder, tokenizer, end_id), "file string, part long, n_documents long, n_ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        bits = max(1, (max(ids_of.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        end = int(end_id).to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
        file, doc_ids, starts, offsets, n_ids, rest = None, [], [], [], 0, b""
        for batch in batches:
            file = file or shared_files.create(path)
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = ids_of.encode(text.as_py()) + end
                doc_ids.append(NO_ID if doc is None else doc)
                starts.append(n_ids)
                n_ids += len(ids) // 4
                rest += ids
                while len(rest) >= 4 * BLOCK:
                    offsets.append(file.tell())
                    file.write(pack(np.frombuffer(rest, "<u4", BLOCK), bits))
                    rest = rest[4 * BLOCK :]
        if file is None:
            return
        if rest:
            offsets.append(file.tell())
            file.write(pack(np.frombuffer(rest, "<u4"), bits))
        file.write(np.stack([doc_ids, starts], axis=1).astype("<i8").tobytes())
        file.write(np.array([*offsets, len(doc_ids), n_ids, len(offsets), bits], "<i8").tobytes() + MAGIC)
        file.close()
        yield pa.record_batch({"file": [path], "part": [part], "n_documents": [len(doc_ids)], "n_ids": [n_ids]})

    return write


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (32-bit numbers)."""
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            file, low = TokenFile(path), 0
            while low < len(file.doc_ids):
                high = max(low + 1, int(np.searchsorted(file.starts, file.starts[low] + READ, "right")) - 1)
                at = file.starts[low : high + 1]
                data = file.ids(int(at[0]), int(at[-1])).tobytes()
                cuts = 4 * (at - at[0])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(file.doc_ids[low:high], mask=file.doc_ids[low:high] == NO_ID),
                        "start": before + at[:-1],
                        "n_tokens": np.diff(at),
                        "ids": pa.array([data[i:j] for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    }
                )
                low = high


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all ``documents`` to files, read these back, and return where each document lies and its checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(docs, new_work_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
