"""Quality rules: text statistics plus a hashed n-gram likelihood ratio.

Two multinomials over hashed one- and two-word n-grams are counted: one over
every document and one over documents that people have judged good. A
document's score is the mean log ratio of the two over its n-grams, so text
that looks less like the trusted documents than like the corpus at large scores
below zero. Ratios shrink towards zero where an n-gram is rare, and weak ones
count as zero, so words that tell nothing don't drown those that do. A fifth of
the trusted documents is held out of the counts; the cut is set so that nearly
all of them are kept. A document is kept if it passes the base rules and its
score reaches the cut.

Null or empty texts have no words and fail the base rules. Repeated rows are
judged one by one and alike; input columns other than doc_id and text are
ignored or passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import BLANKS, blank_words, read_table
from ledgerfold.session import run_folder

BUCKETS = 1 << 20
#: Occurrences, spread as in the corpus, that every bucket has besides its own.
PRIOR = 10
#: Log ratios closer to zero than this count as zero.
LEAST_WEIGHT = 1.0
#: Weights are kept in tenths, as small integers.
STEPS = 10
#: Up to so many trusted ids, about 30 MB, go to every task; more of them meet the documents in a shuffle.
BROADCAST_IDS = 1_000_000
#: One of so many trusted documents is held out to set the cut.
HELD_OUT = 5
#: Share of the held-out documents that may score below the cut.
MAX_LOST = 0.01
#: The cut is never higher than this, however well the held-out documents score.
MIN_SCORE = -0.01
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"


def _neighbours(hashes: Column) -> Column:
    """Hashes of each two neighbouring elements."""
    return F.transform(F.slice(hashes, F.lit(2), F.size(hashes)), lambda x, i: F.xxhash64(F.get(hashes, i), x))


def _hashed(docs: DataFrame) -> DataFrame:
    """Adds ``words`` and the hashed one- and two-word n-grams ``h1`` and ``h2``."""
    return (docs.withColumn("words", blank_words(F.col("text")))
            .withColumn("h1", F.transform("words", lambda w: F.xxhash64(w)))
            .withColumn("h2", _neighbours(F.col("h1"))))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """doc_id and held_out of all documents judged good and not toxic; a hash of the id tells which are held out."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    marked = good.withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    return F.broadcast(marked) if good.count() <= BROADCAST_IDS else marked


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``weights``: each n-gram bucket's log ratio of target to corpus probability, in steps.

    The corpus counts cover every document, the target counts the trusted ones
    that are not held out. Without any, every weight is zero.
    """
    spark = docs.sparkSession
    target = trusted.where("NOT held_out").select("doc_id", F.lit(1).alias("trusted"))
    grams = (_hashed(docs.select("doc_id", "text").join(target, "doc_id", "left"))
             .select("trusted", F.explode(F.concat("h1", "h2")).alias("h")))
    (grams.groupBy(F.pmod("h", F.lit(buckets)).cast("int").alias("bucket"))
     .agg(F.count("*").alias("n"), F.count("trusted").alias("t")).write.parquet(path := run_folder(spark, "ngram-counts")))
    counts = spark.read.parquet(path)
    totals = counts.agg((F.sum("t") / F.sum("n")).alias("share"))  # one row
    ratio = F.log((F.col("t") + PRIOR * F.col("share")) / ((F.col("n") + PRIOR) * F.col("share")))
    strong = (counts.crossJoin(F.broadcast(totals)).where("share > 0").withColumn("ratio", ratio)
              .where(F.abs("ratio") >= LEAST_WEIGHT).select("bucket", F.round(STEPS * F.col("ratio")).cast("smallint").alias("weight")))
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(strong, "bucket", "left")
    in_order = F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("weight", F.lit(0).cast("smallint")).alias("weight"))))
    every.agg(in_order["weight"].alias("weights")).write.parquet(path := run_folder(spark, "ngram-weights"))
    return spark.read.parquet(path)


def as_constant(weights: DataFrame) -> Column:
    """The one value of ``weights`` as a column for every row.

    A session variable keeps the array out of the query's text; a joined row
    would be copied for every document.
    """
    spark = weights.sparkSession
    spark.sql("DECLARE OR REPLACE VARIABLE ngram_weights ARRAY<SMALLINT>")
    spark.sql("SET VARIABLE ngram_weights = (SELECT weights FROM {weights})", weights=weights)
    return F.expr("session.ngram_weights")


def _score(weights: Column) -> Column:
    """Mean weight of the n-grams in ``h1`` and ``h2``."""
    grams = F.concat("h1", "h2")
    total = F.aggregate(grams, F.lit(0).cast("long"), lambda t, h: t + F.get(weights, F.pmod(h, F.size(weights)).cast("int")))
    return F.when(F.size(grams) > 0, total / (STEPS * F.size(grams))).otherwise(0.0)


def held_out_cut(docs: DataFrame, trusted: DataFrame, weights: Column) -> float:
    """The score that all but ``MAX_LOST`` of the held-out documents reach, ``MIN_SCORE`` at most."""
    held = docs.select("doc_id", "text").join(trusted.where("held_out"), "doc_id", "left_semi")
    scores = _hashed(held).where(F.size("words") >= MIN_WORDS).select(_score(weights).alias("score"))
    cut = scores.agg(F.percentile_approx("score", MAX_LOST)).first()[0]
    return MIN_SCORE if cut is None else min(cut, MIN_SCORE)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Adds the text statistics and ``h1`` and ``h2``, the hashed one- and two-word n-grams.

    n_repeat_words counts words in three-word windows that occur at least twice.
    Sorting the windows by hash makes equal ones neighbours; each repeated
    window then adds the words that the next repeated one does not cover.
    Texts whose windows all differ skip the sort.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    hashed = _hashed(docs).withColumn("h3", _neighbours(F.col("h2"))).withColumn("lines", lines)
    by_hash = F.sort_array(F.transform("h3", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("by_hash", F.when(F.size(F.array_distinct("h3")) < F.size("h3"), by_hash))

    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get("by_hash", k)["h"] == x["h"], F.lit(False))

    repeats = F.filter("by_hash", lambda x, k: same(x, k - 1) | same(x, k + 1))
    placed = sorted_.withColumn("starts", F.sort_array(F.transform(repeats, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return placed.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "h1", "h2")


def judge(docs: DataFrame, weights: Column, min_score: float = MIN_SCORE) -> DataFrame:
    """Adds the statistics, ``score``, ``base_failed`` and ``kept`` to each row of doc_id and text.

    ``weights`` is an array with the weight of each n-gram bucket, the same for every row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (with_statistics(docs)
            .withColumn("score", _score(weights))
            .withColumn("base_failed", failed)
            .withColumn("verdict", ~failed & (F.col("score") >= min_score))
            # Spark moves no filter below a generated column, so a filter on the verdict doesn't repeat the work above.
            .withColumn("kept", F.explode_outer(F.array("verdict")))
            .drop("h1", "h2", "verdict"))


def _judged(docs: DataFrame, rows: DataFrame, labels: DataFrame, min_score: float | None) -> DataFrame:
    """``rows`` judged by what ``docs`` and ``labels`` tell; without ``min_score`` the held-out documents set the cut."""
    trusted = trusted_ids(labels)
    weights = as_constant(ngram_weights(docs, trusted))
    return judge(rows, weights, held_out_cut(docs, trusted, weights) if min_score is None else min_score)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_score: float | None = None) -> DataFrame:
    """Judges every row of ``docs`` (doc_id, text); see ``judge`` for the columns."""
    return _judged(docs, docs.select("doc_id", "text"), labels, min_score)


def keep_good(docs: DataFrame, labels: DataFrame, min_score: float | None = None) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return _judged(docs, rows, labels, min_score).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the statistics behind it."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.drop("text")
