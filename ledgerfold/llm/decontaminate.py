"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting (term, document, position) for every corpus word
that some benchmark item uses. A window of consecutive item words can only
occur where its rarest terms stand at the right distance, so the index lists of
the two rarest terms of each window are shifted to the item's start and
intersected; what remains is compared word by word with the documents. Items
with a window whose rarest terms stand close together, in any order, are
proximity matches; every exact match is one too.

Documents are identified by doc_id: repeated rows count as one document. A null
or empty text has no words, and an item without words never occurs. Items with
equal texts share their occurrences. Other columns of either table are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.text import ascii_lower, read_table
from ledgerfold.session import run_folder

WINDOW = 10
#: Words of a document that must hold a window's rarest terms for a proximity match.
NEAR_SPAN = 20
NEAR_TERMS = 3
#: Benchmark vocabularies up to this many terms are broadcast; larger ones join by shuffle.
BROADCAST_TERMS = 500_000
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Stands behind each document's last word, so that its posting holds the word count.
END = "\n"


def _pieces(text: Column) -> Column:
    """Lower-cased words; an empty string may stand before the first and after the last."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows of each distinct item text: text_key, start, words. Shorter items give one window."""
    items = (benchmark.select(F.xxhash64("text").alias("text_key"), _pieces(F.col("text")).alias("words"))
             .withColumn("words", F.array_remove("words", "")).where(F.size("words") > 0).dropDuplicates(["text_key"]))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (items.select("text_key", "words", F.explode(starts).alias("start"))
            .select("text_key", "start", F.slice("words", F.col("start") + 1, F.lit(window)).alias("words")))


def build_index(docs: DataFrame, windows: DataFrame, path: str) -> DataFrame:
    """Stores and returns the postings (term, doc_id, position) of all benchmark words in ``docs``.

    Each document also gets a posting of END behind its last word, and of the
    empty string where its text starts or ends with a separator.
    """
    spark = docs.sparkSession
    terms = windows.select(F.explode("words").alias("term")).distinct()
    terms = terms.union(spark.createDataFrame([(END,), ("",)], "term string"))
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    tokens = docs.select("doc_id", F.posexplode(F.concat(_pieces(F.col("text")), F.array(F.lit(END)))).alias("position", "term"))
    tokens.join(terms, "term", "left_semi").write.parquet(path)
    return spark.read.parquet(path)


def rank_terms(windows: DataFrame, index: DataFrame, path: str) -> DataFrame:
    """``windows`` with their words as ``ranked``, rarest first and then by place: structs of corpus count n, offset in the item and term.

    The result is as large as the benchmark; it is stored at ``path`` and read back.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = windows.select("text_key", "start", F.posexplode("words").alias("k", "term"))
    ranked = F.sort_array(F.collect_list(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), (F.col("start") + F.col("k")).alias("offset"), "term")))
    (windows.join(placed.join(counts, "term", "left").groupBy("text_key", "start").agg(ranked.alias("ranked")), ["text_key", "start"])
     .write.parquet(path))
    return windows.sparkSession.read.parquet(path)


def phrase_matches(docs: DataFrame, windows: DataFrame, index: DataFrame) -> DataFrame:
    """Every occurrence of a ranked window in a document: text_key, doc_id, position, length.

    Positions count from the document's first split piece, as in the index.
    """
    pairs = windows.where(F.col("ranked")[0]["n"] > 0).select("text_key", "start", F.col("ranked")[0].alias("a"),
                          F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0]).alias("b"))
    wanted = (pairs.select("text_key", F.explode(F.array("a", "b")).alias("x"))
              .select("text_key", "x.offset", "x.term").distinct())
    aligned = (index.join(wanted, "term").select("text_key", "doc_id", "offset", (F.col("position") - F.col("offset")).alias("shift"))
               .groupBy("text_key", "doc_id", "shift").agg(F.collect_set("offset").alias("offsets")))
    found = (aligned.select("*", F.explode("offsets").alias("rarest"))
             .join(pairs.select("text_key", "start", F.col("a.offset").alias("rarest"), F.col("b.offset").alias("second")),
                   ["text_key", "rarest"])
             .where(F.array_contains("offsets", F.col("second")))
             .join(windows.select("text_key", "start", "words"), ["text_key", "start"])
             .select("text_key", "doc_id", (F.col("shift") + F.col("start")).alias("position"), "words"))
    candidates = found.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "position", "words")).alias("candidates"))
    read = (docs.select("doc_id", "text").join(candidates, "doc_id")
            .select("doc_id", "candidates", _pieces(F.col("text")).alias("pieces")))
    same = F.filter("candidates", lambda c: (c["position"] >= 0) & (
        F.slice("pieces", F.greatest(c["position"], F.lit(0)) + 1, F.size(c["words"])) == c["words"]))
    return (read.select("doc_id", F.explode(same).alias("c"))
            .select("c.text_key", "doc_id", "c.position", F.size("c.words").alias("length")).distinct())


def proximity_matches(windows: DataFrame, index: DataFrame, span: int = NEAR_SPAN, terms: int = NEAR_TERMS) -> DataFrame:
    """Items of which some window's ``terms`` rarest words stand within ``span`` words of a document: text_key, doc_id.

    Words that no document has are passed over. A window with fewer different
    words needs all of them, and one of which the documents know fewer never matches.
    """
    known = F.array_distinct(F.transform(F.filter("ranked", lambda x: x["n"] > 0), lambda x: x["term"]))
    groups = (windows.select("text_key", F.slice(known, 1, terms).alias("group"),
                             F.least(F.lit(terms), F.size(F.array_distinct("words"))).alias("needed"))
              .where(F.size("group") == F.col("needed")).select("text_key", F.array_sort("group").alias("group")).distinct())
    by_term = groups.select("text_key", "group", F.explode("group").alias("term"))
    wanted = by_term.groupBy("text_key", "term").agg(F.min(F.size("group")).alias("needed"))
    ahead = Window.partitionBy("text_key", "doc_id").orderBy("position").rangeBetween(0, span - 1)
    placed = (index.join(wanted, "term").withColumn("near", F.collect_set("term").over(ahead))
              .where(F.size("near") >= F.col("needed")).select("text_key", "doc_id", "term", "near").distinct())
    return (placed.join(by_term, ["text_key", "term"]).where(F.size(F.array_except("group", "near")) == 0)
            .select("text_key", "doc_id").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per doc_id: n_words, n_hit, item_ids (occurring exactly), near_ids and contaminated.

    n_hit counts the document's words that lie inside any occurring window.
    ``item_ids`` and ``near_ids`` are sorted arrays of strings; items with a null
    id count for n_hit only.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    windows = benchmark_windows(benchmark, window)
    index = build_index(docs, windows, run_folder(spark, "phrase-index"))
    windows = rank_terms(windows, index, run_folder(spark, "ranked-windows"))
    ids = benchmark.select(F.xxhash64("text").alias("text_key"), F.col("item_id").cast("string").alias("item_id")).distinct()

    hits = phrase_matches(docs, windows, index)
    hits.write.parquet(path := run_folder(spark, "phrase-hits"))
    hits = spark.read.parquet(path)
    reach = F.max(F.col("position") + F.col("length"))
    before = Window.partitionBy("doc_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy("doc_id", "position").agg(reach.alias("end"))
    fresh = F.greatest(F.col("end") - F.greatest(F.col("position"), F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    covered = spans.select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))

    def named(matches: DataFrame, name: str) -> DataFrame:
        return (matches.select("text_key", "doc_id").distinct().join(ids, "text_key")
                .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias(name)))

    lengths = (index.where(F.col("term").isin(END, "")).groupBy("doc_id")
               .agg((F.max(F.when(F.col("term") == END, F.col("position")))
                     - F.countDistinct(F.when(F.col("term") == "", F.col("position")))).alias("n_words")))
    none = F.array().cast("array<string>")
    return (lengths.join(covered, "doc_id", "left").join(named(hits, "item_ids"), "doc_id", "left")
            .join(named(proximity_matches(windows, index), "near_ids"), "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_ids", none).alias("near_ids"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def without_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a benchmark window; rows without a doc_id stay."""
    found = contamination(docs, benchmark, window).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_ids").cast("long").alias("n_near"))
