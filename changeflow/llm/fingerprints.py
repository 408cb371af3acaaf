"""Text fingerprints whose agreement estimates how alike two texts are.

A text is a bag of words, each weighted by how often it occurs. For every place of
the fingerprint, consistent weighted sampling draws one word with its weight's level:
random numbers that depend only on the word and the place (two gamma variates and
an offset) turn the weight into a rank, and the lowest rank wins. Two texts agree in a place
with a chance equal to their generalised Jaccard similarity, the sum of the smaller
weights over the sum of the larger ones.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Places of a fingerprint. The standard error of a likeness is at most 1/16.
PLACES = 64
#: Places that one aggregate ranks. The code for all of them would be too long for the virtual machine to compile, and run many times slower.
TOGETHER = 16
LAST_ID = 2**63 - 1


def word_weights(rows: DataFrame, text: str, other: str) -> DataFrame:
    """One row per distinct word of each row's two texts, with ``word`` (hashed), its count ``weight`` and the ``side`` it stands on.

    A word that both texts have equally often gives one row with side ``both``; otherwise each text that has it gives a row of its own,
    ``one`` or ``other``. A row whose texts have no words gives a null word. Words lie between white space. All other columns are kept.
    """
    split = lambda text: F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r\f\v", "     "), " "), "")
    marked = lambda text, mark: F.transform(split(text), lambda word: F.concat(word, F.lit(mark)))  # the last character tells the text
    rows = rows.withColumn("_words", F.sort_array(F.concat(marked(text, "0"), marked(other, "1")))).drop(text, other)
    last_of_word = lambda word, k: ~word.eqNullSafe(F.get("_words", k + 1))
    lasts = F.filter(F.transform("_words", lambda word, k: F.when(last_of_word(word, k), k)), lambda k: k.isNotNull())
    rows = rows.withColumn("_lasts", lasts)
    word, count = lambda k: F.substring(F.get("_words", k), F.lit(1), F.length(F.get("_words", k)) - 1), lambda k, n: k - F.coalesce(F.get("_lasts", n - 1), F.lit(-1))
    term = lambda k, n: F.struct(F.xxhash64(word(k)).alias("word"), F.endswith(F.get("_words", k), F.lit("1")).alias("is_other"), count(k, n).alias("n"))
    rows = rows.withColumn("_terms", F.transform("_lasts", term))
    # the two terms of a word of both texts are neighbours
    same = lambda t, k: F.coalesce((F.get("_terms", k)["word"] == t["word"]) & (F.get("_terms", k)["n"] == t["n"]), F.lit(False))
    side = lambda t, k: F.when(t["is_other"], F.when(~same(t, k - 1), "other")).otherwise(F.when(same(t, k + 1), "both").otherwise("one"))
    sided = F.transform("_terms", lambda t, k: F.struct(t["word"].alias("word"), t["n"].alias("weight"), side(t, k).alias("side")))
    rows = rows.withColumn("_sided", F.filter(sided, lambda t: t["side"].isNotNull()))
    return rows.select(*(c for c in rows.columns if c[0] != "_"), F.explode_outer("_sided").alias("_term")).select("*", "_term.*").drop("_term")


def rank(word: Column, log_weight: Column, place: Column) -> Column:
    """The rank of a word with its weight in one place of the fingerprint. Equal ranks mean the same word at the same level."""
    a, b = F.xxhash64(word, 2 * place), F.xxhash64(word, 2 * place + 1)
    unit = lambda bits, low, n: ((F.shiftrightunsigned(bits, low).bitwiseAND(2**n - 1)) + 0.5) / 2.0**n
    spread = -F.log(unit(a, 0, 20) * unit(a, 20, 20))  # gamma variates with shape 2
    height = -F.log(unit(b, 0, 31) * unit(b, 31, 31))
    offset = unit(a, 40, 24)
    level = F.floor(log_weight / spread + offset)
    return F.log(height) - spread * (level - offset + 1)


def fingerprints(rows: DataFrame, text: str, other: str, keys: list[str], places: int = PLACES) -> DataFrame:
    """``keys``, and the fingerprints ``samples`` and ``other_samples`` (lowest ranks) of two texts of each row; ``keys`` must tell rows apart.

    Texts without words have null in every place. Texts with the same words in any order have the same fingerprint. Words that both texts
    have equally often are ranked once for both.
    """
    weights = word_weights(rows.select(*keys, text, other), text, other).withColumn("log_weight", F.log("weight"))
    weights = weights.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(places - 1), F.lit(TOGETHER))))
    lowest = [F.min(rank(F.col("word"), F.col("log_weight"), F.col("first") + k)).alias(f"_{k}") for k in range(TOGETHER)]
    by_side = weights.groupBy(*keys, "first", "side").agg(*lowest)
    without = lambda side: F.array(*(F.min(F.when(F.col("side") != side, F.col(f"_{k}"))) for k in range(TOGETHER)))
    parts = by_side.groupBy(*keys, "first").agg(without("other").alias("samples"), without("one").alias("other_samples"))
    whole = lambda name: F.slice(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first", name))), lambda part: part[name])), 1, places)
    return parts.groupBy(*keys).agg(whole("samples").alias("samples"), whole("other_samples").alias("other_samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each place."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(F.hash(x).cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of places in which two fingerprints agree."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), lambda same: same)) / F.size(one)


def with_neighbours(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents in ascending id order, cut into slices, each with the next one's ``next_text``.

    Rows with equal ids are ordered by text, null ids come last, and the first document follows
    the last. Adds ``slice`` and ``place`` (in it). The first document of a slice is also the ``guest`` at
    the end of the slice before, so that all later steps stay within a slice.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    n_slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("doc_id").repartitionByRange(n_slices, "doc_id").groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first"))
    firsts = sorted(r["first"] for r in ids.collect()) or [0]  # one for each slice
    step = max(1, round(len(firsts) ** 0.5))
    coarse, fine = (F.array(*(F.lit(x) for x in part)) for part in (firsts[::step], firsts))
    reached = lambda starts: F.size(F.filter(starts, lambda first: first <= F.col("doc_id")))
    block = F.greatest(reached(coarse) - 1, F.lit(0)) * step
    rows = rows.withColumn("block", block).withColumn("home", F.greatest(F.col("block") + reached(F.slice(fine, F.col("block") + 1, step)) - 1, F.lit(0)))
    home, guest = F.struct(F.col("home").alias("slice"), F.lit(False).alias("guest")), F.struct(F.pmod(F.col("home") - 1, F.lit(len(firsts))).alias("slice"), F.lit(True).alias("guest"))
    copies = F.when(F.get(fine, F.col("home")) == F.col("doc_id"), F.array(home, guest)).otherwise(F.array(home))
    placed = rows.select("doc_id", "text", F.explode(copies).alias("copy")).select("doc_id", "text", "copy.*")
    order = Window.partitionBy("slice").orderBy("guest", "doc_id", "text")
    return placed.withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order))


def compared_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts, of their edited forms, and how alike these and the next documents are.

    The edited text has the last quarter of its characters replaced by the first as many of the next document.
    """
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    rows = with_neighbours(docs, doc_id, text).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.withColumn("edited", F.when(~F.col("guest"), edited))
    kept = ["slice", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    known = fingerprints(rows.select(*kept, "text", "edited"), "text", "edited", kept)
    pairs = known.withColumnsRenamed({"samples": "own", "other_samples": "edit"})
    pairs = pairs.withColumn("next", F.lead("own").over(Window.partitionBy("slice").orderBy("place"))).where(~F.col("guest"))
    return pairs.select(
        F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of their edited forms."""
    return compared_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
