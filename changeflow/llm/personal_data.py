"""Personal data in texts: fixed patterns, and what several weak hints agree on.

E-mail addresses, IP addresses, payment cards and phone numbers that pass their checks
are always found. Other candidates (numbers that fail a check, and values given to a name, such as keys
and passwords) are voted on by simple labelers: patterns, lists of known words and
prefixes, and the words around. Expectation-maximisation over the votes of all documents
estimates how far each labeler can be trusted, without any labels; a classifier
trained on the outcome then decides on each candidate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the labelers decide on.
WEAK_KINDS = ("secret", "number")
LABELERS = ("check", "known", "context", "variety")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Ten digits as in (212) 555-0100 or 212.555.0100.
_LOCAL_PHONE = re.compile(r"(?<![0-9.+(-])(?:\(([0-9]{3})\)[\x20.-]?|([0-9]{3})\.)([0-9]{3})[\x20.-][0-9]{4}(?![0-9]|[.-][0-9])")
_VALUE = re.compile(r"[=:][ \t]?[\"']?([A-Za-z0-9+/_-]{16,})")
_DIGIT = re.compile(r"[0-9]")

# Words that name personal data, and words that name other numbers, in lower case.
PERSONAL_WORDS = frozenset("account bank birth call card cell contact credit email fax iban id mail mobile passport phone pin reach ssn tel telephone visa".split())
OTHER_WORDS = frozenset("build chapter count date edition isbn issue item order page part serial sku total version volume year".split())
SECRET_WORDS = frozenset("apikey auth credential key passwd password pwd secret token".split())
# First digits of payment cards by issuer.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign: letters before it, as far as an earlier address allows, and a domain with a dot."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, tuple[int, ...]]]]:
    """Sure spans (kind, start, end), and open ones (weak kind, start, end, votes of the labelers: 1, 0 or -1)."""
    sure, weak = [(0, *span) for span in emails(text)], []
    if _DIGIT.search(text):
        sure += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                sure.append((2, *m.span()))
            elif 9 <= len(digits) <= 19:
                known = 1 if len(digits) >= 15 and digits.startswith(CARD_PREFIXES) else 0
                weak.append((1, *m.span(), (-1, known, _context(text, m.start(), PERSONAL_WORDS), _variety(digits, 4))))
        for m in _LOCAL_PHONE.finditer(text):
            valid = 1 if min(m[1] or m[2], m[3]) >= "200" else -1  # area and exchange codes don't start with 0 or 1
            weak.append((1, *m.span(), (valid, 0, _context(text, m.start(), PERSONAL_WORDS), _variety(m[0], 4))))
        sure += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    if "=" in text or ":" in text:
        for m in _VALUE.finditer(text):
            value = m[1]
            mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            name = re.findall(r"[a-z]+", text[max(0, m.start() - 24) : m.start()].lower())[-2:]
            known = 1 if SECRET_WORDS & {*name, "".join(name)} else -1
            weak.append((0, *m.span(1), (1 if mixed else -1, known, _context(text, m.start(), SECRET_WORDS), _variety(value, 8))))
    taken = sorted((s, e) for _, s, e in sure)
    starts = np.array([s for s, _ in taken] + [len(text) + 1])
    free = [w for w in weak if not any(s < w[2] and w[1] < e for s, e in taken[max(0, int(np.searchsorted(starts, w[1])) - 4) : int(np.searchsorted(starts, w[2]))])] if taken else weak
    return sure, free


def _context(text: str, start: int, wanted: frozenset) -> int:
    words = set(re.findall(r"[a-z]+", text[max(0, start - 40) : start].lower())[-4:])
    return 1 if words & wanted else -1 if words & OTHER_WORDS else 0


def _variety(value: str, least: int) -> int:
    return 1 if len(set(value)) >= least else -1


def features(kind: int, votes: tuple[int, ...]) -> np.ndarray:
    """What the classifier sees of a candidate: its kind, and each labeler's vote for and against."""
    return np.array([kind == 0, kind == 1, *(v > 0 for v in votes), *(v < 0 for v in votes)], float)


def train_labelers(docs: DataFrame, text: str = "text", rounds: int = 100) -> dict[tuple, float]:
    """Chance that a candidate is personal data, for each kind and pattern of votes.

    Votes are counted over all documents; there are at most 2 * 3**4 patterns. With no candidates the result is empty.
    """
    counts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_patterns, "kind int, votes string, n long")
    rows = counts.groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    patterns = [(r["kind"], tuple(map(int, r["votes"].split(",")))) for r in rows]
    return agreed(patterns, np.array([r["n"] for r in rows], float), rounds)


def agreed(patterns: list[tuple], n: np.ndarray, rounds: int = 100) -> dict[tuple, float]:
    """Expectation-maximisation over counted votes, then a logistic classifier trained on its outcome."""
    if not patterns:
        return {}
    votes = np.array([v for _, v in patterns])
    kind = np.array([k for k, _ in patterns])
    personal = 1 / (1 + np.exp(-votes.sum(axis=1)))  # to begin with, the majority is right
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for k in np.unique(kind):
            own = kind == k
            yes, no = n[own] * personal[own], n[own] * (1 - personal[own])
            log_odds[own] += math.log((yes.sum() + 1) / (no.sum() + 1))
        yes, no = n * personal, n * (1 - personal)
        for j in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                cast = votes[:, j] == vote
                # three votes each way in advance: labelers are better than chance
                trust = math.log((yes[cast].sum() + 1 + 3 * (vote > 0)) / (yes.sum() + 6)) - math.log((no[cast].sum() + 1 + 3 * (vote < 0)) / (no.sum() + 6))
                log_odds[cast] += trust
        personal = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    x = np.stack([features(k, v) for k, v in patterns])
    w, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ w))
        w += 2.0 * (x.T @ (share * (personal - p)) - 1e-4 * w)
    return {pattern: float(1 / (1 + np.exp(-f @ w))) for pattern, f in zip(patterns, x)}


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update((kind, votes) for kind, _, _, votes in candidates(text.as_py() or "")[1])
    yield pa.record_batch(
        {
            "kind": pa.array([k for k, _ in seen], pa.int32()),
            "votes": pa.array([",".join(map(str, v)) for _, v in seen], pa.string()),
            "n": pa.array(list(seen.values()), pa.int64()),
        }
    )


def personal_spans(text: str, chances: dict[tuple, float], least: float = 0.5) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by kind, then place: the sure ones, and others that are personal data with at least chance ``least``."""
    sure, weak = candidates(text)
    found = [(KINDS[k], s, e) for k, s, e in sorted(sure)]
    return found + [(WEAK_KINDS[k], s, e) for k, s, e, votes in sorted(weak) if chances.get((k, votes), 0.0) >= least]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``, an array of spans (``kind``, ``start``, ``end``; in characters, the end not included).

    Null and empty texts have none. Every row is looked at whole, also when it repeats. A column that is already named
    ``personal_data`` is replaced.
    """
    docs = docs.drop("personal_data")
    chances = train_labelers(docs, text)
    schema = docs.select("*", F.expr("cast(null as array<struct<kind: string, start: long, end: long>>)").alias("personal_data")).schema
    place = docs.columns.index(text)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(x.as_py() or "", chances)] for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(span))], names=schema.names)

    return docs.mapInArrow(find, schema)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind in angle brackets, and the same columns. A null text stays null."""
    chances = train_labelers(docs, text)
    place = docs.columns.index(text)

    def replace(value: str) -> str:
        parts, done = [], 0
        for kind, start, end in sorted(personal_spans(value, chances), key=lambda s: s[1:]):
            if start >= done:
                parts += [value[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if x.as_py() is None else replace(x.as_py()) for x in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if k == place else c for k, c in enumerate(batch.columns)], names=batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts and a checksum of the fixed patterns, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"),
    )
