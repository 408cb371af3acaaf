"""Secrets in texts: known forms, and strings that look random.

Values assigned to names such as ``password``, access keys and long hexadecimal strings
are always found. Other secrets are recognised by their randomness: each run
of characters of one class (hexadecimal digits, or those of base64) is a candidate, a window slides over it,
and the Shannon entropy of the characters inside tells random strings from words. The window's
character counts change by one character in and one out at each step. An allow list suppresses
candidates that are known to be harmless, such as checksums and placeholders.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: The kind of strings that only their entropy tells.
RANDOM = "random"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")


@dataclass(frozen=True)
class CharacterClass:
    """Runs of these characters are candidates; ``least`` is the entropy in bits of a window that counts as random."""

    run: re.Pattern
    window: int
    least: float


#: 20 random hexadecimal digits have 3.4 bits on average, 24 random base64 characters 4.3; words in one piece stay below 3.8.
CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![0-9A-Za-z])"), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 3.95),
)

#: Candidates that are no secrets, by themselves or by the text just before them.
ALLOWED = (
    re.compile(r"[0-9]+\Z"),  # plain numbers
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z"),  # UUIDs
    re.compile(r"(?i).*(example|placeholder|changeme|your[_-]|xxxx|abcdefgh|01234567)"),
)
ALLOWED_BEFORE = re.compile(r"(?i)(https?:\S*|\b(sha-?[0-9]+|md5|crc|checksum|digest|commit|integrity|etag|uuid|isbn)\b\W{0,3})\Z")
#: Characters before a candidate that :data:`ALLOWED_BEFORE` looks at.
BEFORE = 200


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of assigned values, access keys and hexadecimal strings, by start and then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def random_stretches(run: str, window: int, least: float) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of ``run`` that windows with an entropy of at least ``least`` bits cover.

    The entropy of a window is log2(n) - sum(c * log2(c)) / n for the counts c of its n characters.
    """
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    most = window * (math.log2(window) - least) + 1e-9
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for k, ch in enumerate(run):
        if k >= window:
            c = counts[run[k - window]]
            counts[run[k - window]] = c - 1
            total += term[c - 1] - term[c]
        c = counts.get(ch, 0)
        counts[ch] = c + 1
        total += term[c + 1] - term[c]
        if k >= window - 1 and total <= most:
            if start >= 0 and k - window + 1 > end:
                yield start, end
                start = -1
            start, end = (k - window + 1 if start < 0 else start), k + 1
    if start >= 0:
        yield start, end


def random_strings(text: str, taken: Sequence[tuple[str, int, int]] = (), classes: Sequence[CharacterClass] = CLASSES) -> list[tuple[str, int, int]]:
    """Spans of random strings that neither overlap ``taken`` (ordered by start) nor are on the allow list.

    Of overlapping ones that of the earlier class counts.
    """
    found: list[tuple[int, int]] = []
    for kind in classes:
        fresh = []
        for m in kind.run.finditer(text):
            if any(p.match(m[0]) for p in ALLOWED) or ALLOWED_BEFORE.search(text, max(0, m.start() - BEFORE), m.start()):
                continue
            fresh += [(m.start() + low, m.start() + high) for low, high in random_stretches(m[0], kind.window, kind.least)]
        found += _apart(fresh, sorted([*found, *((s, e) for _, s, e in taken)]))
    return [(RANDOM, start, end) for start, end in sorted(found)]


def _apart(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``others``; both are ordered."""
    out, k, reached = [], 0, 0
    for start, end in spans:
        while k < len(others) and others[k][0] < end:
            reached = max(reached, others[k][1])
            k += 1
        if reached <= start:
            out.append((start, end))
    return out


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text: the known forms, then random strings."""
    known = known_forms(text)
    return known + random_strings(text, known)


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``docs`` with ``output``, an array of spans (``kind``, ``start``, ``end``; in characters, the end not included).

    Null and empty texts have none. Every row is looked at whole and by itself, also when it
    repeats. A column that is already named ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = docs.select("*", F.expr("cast(null as array<struct<kind: string, start: long, end: long>>)").alias(output)).schema
    place = docs.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(x.as_py() or "")] for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span))], names=schema.names)

    return docs.mapInArrow(find, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts and a checksum of the known forms, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
