"""Line dedup with a log-template tree.

Every line walks a tree of fixed depth: first by its number of tokens, then by
its leading tokens, where numbers count as variable fields. Inside a leaf, lines
that agree in most tokens have at least one run of tokens in common, so the most
frequent line with a run is a template for the others that have it; those that
agree with it token by token belong to it. A leaf has as many templates as its
lines need. A template seen in several documents is boilerplate or copied text,
and only the document with the smallest doc_id keeps its lines.

Lines in which most tokens hold numbers, or fewer than ``MIN_TOKENS`` don't, are
data rather than a template with fields: only equal ones recur.

Tokens stand between white space; in scripts written without spaces, each
character is one. Lines of fewer than ``MIN_TOKENS`` tokens are always kept. A null text stays
null. Repeated rows of a doc_id are one document, and rows without a doc_id are
left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import blank_words, read_table
from ledgerfold.session import run_folder

DEPTH = 3
#: What a number becomes.
FIELD = "<*>"
MIN_TOKENS = 3
#: Per cent of its tokens in which a line agrees with its template.
MIN_AGREEMENT = 80
#: White space beyond ASCII, or a Thai, Lao, Burmese, Khmer, Japanese or Chinese letter. Looking ahead passes Latin text quickly.
UNSPACED = ("(?=[^\\x00-\\x84\\xA1-\\u0DFF])(?:[\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]|"
            "([\\u0E00-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3040-\\u30FF\\u3400-\\u4DBF\\u4E00-\\u9FFF\\uF900-\\uFAFF\\x{20000}-\\x{3FFFF}]))")


def parse_lines(docs: DataFrame) -> DataFrame:
    """Every line's place in the tree: doc_id, line_no, n_tokens, leaf, tokens (hashes) and line (their hash)."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    masked = F.regexp_replace("line", "[0-9]+", FIELD)
    # ASCII lines have as many bytes as characters and need no second search.
    spaced = F.when(F.octet_length("line") > F.length("line"), F.regexp_replace(masked, UNSPACED, " $1 ")).otherwise(masked)
    tokens = lines.select("doc_id", "line_no", "line", blank_words(spaced).alias("tokens"))
    n = F.size("tokens")
    tokens = tokens.withColumn("constant", F.size(F.filter("tokens", lambda x: ~F.contains(x, F.lit(FIELD)))))
    # A line that is mostly numbers has a leaf of its own, where only equal lines meet.
    mostly_numbers = (F.col("constant") < n) & ((F.col("constant") < MIN_TOKENS) | (2 * F.col("constant") < n))
    tokens, alone = tokens.withColumn("alone", mostly_numbers), F.col("alone")
    return tokens.select("doc_id", "line_no", n.alias("n_tokens"),
                         F.when(alone, F.xxhash64("line")).otherwise(F.xxhash64(n, F.slice("tokens", 1, F.lit(DEPTH)))).alias("leaf"),
                         F.transform("tokens", lambda x: F.hash(x)).alias("tokens"),
                         F.when(alone, F.xxhash64("line")).otherwise(F.xxhash64("tokens")).alias("line"))


def _runs(leaf: Column, tokens: Column) -> Column:
    """Hashes of a line's runs of tokens, one more than the tokens in which it may differ from its template."""
    n = F.size(tokens)
    runs = F.floor(n * (100 - MIN_AGREEMENT) / 100 + 1e-6).cast("int") + 1

    def run(i: Column) -> Column:
        start = F.floor(i * n / runs).cast("int")
        return F.xxhash64(leaf, i, F.slice(tokens, start + 1, F.floor((i + 1) * n / runs).cast("int") - start))

    return F.transform(F.sequence(F.lit(0), runs - 1), run)


def template_members(kinds: DataFrame) -> DataFrame:
    """(line, template) for every line of ``kinds`` (leaf, line, tokens, n) and each template that it belongs to, itself included."""
    runs = kinds.select("line", "n", F.explode(_runs(F.col("leaf"), F.col("tokens"))).alias("run"))
    leaders = runs.groupBy("run").agg(F.max(F.struct("n", "line")).alias("top"), F.count("*").alias("lines")).where("lines > 1")
    pairs = (runs.join(leaders, "run").select("line", F.col("top.line").alias("template")).where("line <> template").distinct())
    templates = kinds.select(F.col("line").alias("template"), F.col("tokens").alias("template_tokens"))
    same = F.size(F.filter(F.zip_with("tokens", "template_tokens", lambda x, y: x == y), lambda x: x))
    close = (pairs.join(kinds.select("line", "tokens"), "line").join(templates, "template")
             .where(100 * same >= MIN_AGREEMENT * F.size("tokens")))
    return close.select("line", "template").union(kinds.select("line", F.col("line").alias("template")))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Lines to drop, as (doc_id, line_no): a template of theirs also occurs in a document with a smaller id."""
    spark = docs.sparkSession
    parse_lines(docs.where("doc_id IS NOT NULL")).where(F.col("n_tokens") >= MIN_TOKENS).write.parquet(
        path := run_folder(spark, "line-templates"))
    lines = spark.read.parquet(path)
    shared = lines.groupBy("leaf").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    (lines.join(shared.select("leaf"), "leaf", "left_semi").groupBy("leaf", "line")
     .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.first("tokens").alias("tokens"))
     .write.parquet(path := run_folder(spark, "line-kinds")))
    kinds = spark.read.parquet(path)
    placed = template_members(kinds).join(kinds.select("line", "first_doc", "last_doc"), "line")
    recurring = (placed.groupBy("template").agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
                 .where("first_doc < last_doc").select("template", "first_doc"))
    # Stored first, so that the join below may split a line that very many documents share.
    (placed.select("line", "template").join(recurring, "template").groupBy("line").agg(F.min("first_doc").alias("first_doc"))
     .write.parquet(path := run_folder(spark, "recurring-lines")))
    drops = spark.read.parquet(path)
    return lines.select("doc_id", "line_no", "line").join(drops, "line").where("doc_id > first_doc").select("doc_id", "line_no")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus n_lines, n_dropped and kept_share (of characters).

    Input columns with the names of these results are replaced.
    """
    dropped = recurring_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("line_dedup_gone"))
    gone, lines = F.col("line_dedup_gone"), F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(dropped, "doc_id", "left").withColumn("line_dedup_text", F.when(gone.isNull(), F.col("text")).otherwise(left))
    results = {"n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"), "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
               "kept_share": F.when(F.length("text") > 0, F.length("line_dedup_text") / F.length("text")).otherwise(1.0)}
    return joined.select(*(F.col("line_dedup_text" if c == "text" else c).alias(c) for c in docs.columns if c not in results),
                         *(column.alias(name) for name, column in results.items()))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines taken out; documents that lose all their words go, being copies of others."""
    cleaned = drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | (F.size(blank_words(F.col("text"))) > 0))
    return cleaned.select(docs.columns)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its recurring lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
