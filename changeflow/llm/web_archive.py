"""Web archives (WARC 1.1) that hold every distinct payload once.

Pages are written as records with fresh headers. Of pages with equal payloads one
keeps it as a ``response``; the others become ``revisit`` records that refer to it.
Only digests and ids are grouped to find these; Spark's text writer makes the files,
whose record separator is that of the format, so tasks can be repeated safely.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import shared_files
from changeflow.session import new_work_dir

END = "\r\n\r\n"
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload in one batch of records that are read.
READ = 8_000_000


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: 20 bits, five hexadecimal digits, give four letters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, records_per_file: int = 50_000) -> None:
    """Write one record per row of ``pages`` under ``folder``, in compressed files.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with the
    smallest id keep it (one, unless rows repeat that id); the others revisit it, null ids too. Smaller payloads are
    always kept. A null payload is empty, and line breaks in an address become spaces.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.regexp_replace(F.coalesce(F.col(url).cast("string"), F.lit("")), "[\r\n]", " ").alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body").cast("binary"))).withColumn("bytes", F.octet_length("body").cast("long"))
    first = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages"))
    linked = rows.join(first.where("pages > 1").drop("pages"), "digest", "left")
    revisit = F.coalesce(~F.col("first_id").eqNullSafe(F.col("page_id")) & F.col("first_id").isNotNull(), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("first_id"), F.lit(">"))))).otherwise(""),
        line("X-Payload-Length", F.col("bytes")),
        F.lit("Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(revisit, F.lit(0)).otherwise(F.col("bytes")),
        F.lit(END),
        F.when(revisit, "").otherwise(F.col("body")),
    )
    linked.select(head.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives under ``folder``, read as a stream from each file.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (both of the full payload, also for revisits) and ``payload`` (null for revisits).
    """
    files = spark.read.format("binaryFile").load(folder).select("path")
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return files.repartition(max(1, files.count())).mapInArrow(_records, schema)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with shared_files.read(path) as raw:
                yield from _parsed(pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw)


def _parsed(stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    number = lambda uri: int(uri[len(RECORD_ID) + 1 : -1]) if uri and uri[len(RECORD_ID) + 1 : -1] else None
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
    rows, held, data = [], 0, b""
    while True:
        while END.encode() not in data:
            more = stream.read(1 << 16)
            if not more:
                break
            data += more
        if data.strip() == b"" or held >= READ:
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)
            rows, held = [], 0
            if data.strip() == b"":
                return
        head, _, data = data.partition(END.encode())
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a record: {version[:80]}")
        fields = dict(x.split(": ", 1) for x in lines)
        left = int(fields["Content-Length"]) + len(END) - len(data)
        if left > 0:
            data += b"".join(iter(_reader(stream, left), b""))
        size = int(fields["Content-Length"])
        body, data = data[:size], data[size + len(END) :]
        held += size
        kept = fields["WARC-Type"] == "response"
        rows.append(
            (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], number(fields.get("WARC-Refers-To")))
            + (fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), body if kept else None)
        )


def _reader(stream: pa.NativeFile, left: int):
    def more() -> bytes:
        nonlocal left
        got = stream.read(left)
        left -= len(got)
        return got

    return more


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to archives, read these back, and return what each record says of its payload."""
    archives = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
