"""Mixing sources by temperature.

Each source's share of tokens is raised to an exponent between 0 (all sources alike) and
1 (as they are), and normalised to the weights of the mixture. The exponent is found by
bisection: as even as a target entropy asks, but repeating no source more often than allowed.
Documents lie in blocks of about equal size; each pass over a source takes its blocks
in another order, until the source's budget of tokens is used up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged
from changeflow.llm.tokens import encoder, tokenizer_file


def token_counts(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``source``, ``draw`` and ``tokens`` for each row with ``source``, ``draw`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            tokens = [max(1, len(ids_of.encode(text.as_py() or "")) // 4) for text in batch["text"]]  # an empty text counts as one
            yield pa.record_batch({"source": batch["source"], "draw": batch["draw"], "tokens": pa.array(tokens, pa.int64())})

    return staged(rows.mapInArrow(count, "source string, draw long, tokens long"), "token-counts")


def mixing_weights(tokens: dict, entropy: float, most_passes: float) -> tuple[dict, float]:
    """Weights of the sources and the exponent that gives them.

    The largest exponent whose weights reach ``entropy`` (as a share of the greatest possible) is wanted. If a
    source would then be repeated more than ``most_passes`` times while another is read once, a larger exponent is taken.
    """
    total = sum(tokens.values())
    shares = {k: n / total for k, n in tokens.items() if n}

    def weights(exponent: float) -> dict:
        raised = {k: s**exponent for k, s in shares.items()}
        return {k: x / sum(raised.values()) for k, x in raised.items()}

    def evenness(exponent: float) -> float:
        return -sum(w * math.log(w) for w in weights(exponent).values() if w) / math.log(len(shares))

    def passes(exponent: float) -> float:
        each = [w / shares[k] for k, w in weights(exponent).items()]
        return max(each) / min(each)

    def bisect(holds_at_0) -> float:
        """The largest exponent for which ``holds_at_0`` is still true, if it is true at 0 and changes once."""
        low, high = 0.0, 1.0
        if holds_at_0(high):
            return high
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if holds_at_0(middle) else (low, middle)
        return low

    if len(shares) < 2:
        return dict.fromkeys(shares, 1.0), 1.0
    exponent = max(bisect(lambda x: evenness(x) >= entropy), bisect(lambda x: passes(x) > most_passes) if passes(0) > most_passes else 0.0)
    return weights(exponent), exponent


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", entropy: float = 0.98, most_passes: float = 2.0, block_tokens: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The documents of the mixture, each as often as it is used, with all their columns.

    The budget is such that the source with the least weight for its size is read once as a whole; so no
    document is lost, and the others are read more often, the last time in part. Adds ``mix_pass`` (from 0) and
    ``mix_at`` (from 0 to 1): read in this order, every stretch of the mixture holds the sources by their weights.
    A null source is a source of its own. Null and empty texts count for one token. Repeated rows count each. An empty table gives
    an empty one. Columns of an earlier mixture, ``mix_pass`` and ``mix_at``, are replaced.

    Only sums per source and per block are gathered; the number of blocks grows with the data.
    """
    docs = docs.drop("mix_pass", "mix_at")
    source_of = F.coalesce(F.col(source).cast("string"), F.lit("\0"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), source_of.alias("source"), F.xxhash64(source_of, text).alias("draw"))
    counts = token_counts(docs.select(source_of.alias("source"), F.xxhash64(source_of, text).alias("draw"), F.col(text).cast("string").alias("text")), tokenizer_file("byte_bpe_50k.json"))
    tokens = {r["source"]: r["tokens"] for r in counts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    weights, _ = mixing_weights(tokens, entropy, most_passes)
    scale = max((tokens[k] / w for k, w in weights.items()), default=1.0)
    plan = [(k, math.ceil(n / block_tokens), max(n, round(weights[k] * scale))) for k, n in tokens.items()]
    budgets = docs.sparkSession.createDataFrame(plan, "source string, blocks long, budget long")  # one row for each source
    rows, counts = (table.join(F.broadcast(budgets), "source").withColumn("block", F.pmod(F.xxhash64("draw", F.lit(seed)), F.col("blocks"))) for table in (rows, counts))
    sizes = counts.groupBy("source", "blocks", "budget", "block").agg(F.sum("tokens").alias("size"))
    whole = Window.partitionBy("source")
    sizes = sizes.withColumn("passes", F.ceil(F.col("budget") / F.sum("size").over(whole)))
    turns = sizes.select("*", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("mix_pass"))
    order = Window.partitionBy("source").orderBy("mix_pass", F.xxhash64("block", "mix_pass", F.lit(seed)), "block")
    turns = turns.withColumn("before", F.sum("size").over(order) - F.col("size")).where("before < budget")
    turn = F.struct("mix_pass", "before", "size")
    turns = turns.groupBy("source", "block").agg(F.collect_list(turn).alias("turns"))
    used = rows.join(turns, ["source", "block"]).select("doc", "budget", "draw", F.explode("turns").alias("turn"))
    place = F.pmod(F.xxhash64("draw", "turn.mix_pass"), F.lit(1 << 30)) / (1 << 30)  # in its block, at random
    at = (F.col("turn.before") + place * F.col("turn.size")) / F.col("budget")
    used = used.select("doc", F.col("turn.mix_pass").cast("int").alias("mix_pass"), at.alias("mix_at"))
    return used.where("mix_at < 1").select("doc.*", "mix_pass", "mix_at")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all ``documents``: which are used, in which pass and place."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "source", "n_chars", "mix_pass", "mix_at")
