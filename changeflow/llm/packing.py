"""Training sequences of fixed length, cut from the concatenation of all documents.

The first pass encodes the documents and writes them with running totals per
partition. Sums over the partition totals then give every document its place among
all tokens, and with it the windows it falls into. Only windows that hold
pieces of several documents need a shuffle to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged
from changeflow.llm.tokens import encoder, tokenizer_file


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents in sequences of ``length`` tokens; only the last sequence can be shorter.

    ``end_id`` follows every document, and a null text counts as empty. Returns one row
    per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (32-bit little-endian numbers).
    Each row is a document of its own, also when ids repeat or are null. Documents keep the order in which Spark reads them.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = "doc_id long, ids binary, doc_tokens long, part long, before long"
    encoded = staged(rows.mapInArrow(_encoder(tokenizer, end_id), schema), "encoded-documents")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))  # one row for each partition
    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))

    def piece(window):
        start = F.greatest(window * length - F.col("at"), F.lit(0))
        end = F.least((window + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            window.alias("sequence_id"),
            (F.col("at") + start - window * length).alias("offset"),
            F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")).alias("ids"),
        )

    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids")


def sequences(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """``sequence_id`` and ``ids`` of whole sequences. Pieces that fill one alone are taken as they are."""
    whole = pieces.where(F.col("length") == length).select("sequence_id", "ids")
    parts = pieces.where(F.col("length") < length).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return whole.union(parts.select("sequence_id", joined.alias("ids")))


def _encoder(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end, part, before = encoder(tokenizer), int(end_id).to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, len(batch), 1000):
                few = batch.slice(low, 1000)
                ids = [ids_of.encode(text.as_py()) + end for text in few["text"]]
                counts = [len(x) // 4 for x in ids]
                starts = [before]
                for n in counts:
                    starts.append(starts[-1] + n)
                before = starts.pop()
                yield pa.record_batch({"doc_id": few["doc_id"], "ids": pa.array(ids, pa.binary()), "doc_tokens": counts, "part": [part] * len(ids), "before": starts})

    return encode


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all ``documents`` in sequences of 1024 tokens, with their checksums."""
    return with_checksums(spark.read.parquet(f"{folder}/documents.parquet"))


def with_checksums(docs: DataFrame) -> DataFrame:
    pieces = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
