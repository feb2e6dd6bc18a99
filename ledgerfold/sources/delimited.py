"""Loading headerless delimited exports: raw lines, cleaning, typing, quarantine.

Export files may end lines in LF, CR LF or CR CR LF, carry blank lines,
and be encoded in UTF-8 or, when their text fits, Latin-1. Lines are read
with LF as the only separator so carriage returns stay visible, a file is
decoded as Latin-1 when any of its lines is not valid UTF-8, and trailing
carriage returns are stripped (nothing else). Line numbers are exact per
file even when a large file is split across many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerfold.session import run_folder

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every raw line of the files under ``path``: file, lineno (1-based), value (raw bytes).

    Each task reads whole lines of one or more file splits. A line's number
    is its index inside its split plus the lines of all earlier splits of
    the same file; only one row per split travels to compute those offsets.
    The lines are stored once, as compressed Parquet, so the offsets and the
    numbering come from one reading and later passes need no shuffle.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select("value", F.col("_metadata.file_name").alias("file"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_blk"),
                   F.spark_partition_id().cast("long").alias("_pid"),
                   F.monotonically_increasing_id().alias("_mid")))
    raw = raw.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS)).drop("_pid", "_mid")
    stored = run_folder(spark, "raw-lines")
    raw.write.parquet(stored)
    raw = spark.read.schema(raw.schema).parquet(stored)
    splits = raw.groupBy("_path", "_blk").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (raw.join(F.broadcast(splits), ["_path", "_blk"])  # one row per split
            .select("file", "_path", (F.col("_idx") - F.col("_first") + F.col("_before") + 1).alias("lineno"), "value"))


def decode_lines(raw: DataFrame, encoding: str | None = None) -> DataFrame:
    """Decode each file as UTF-8, or as Latin-1 when any of its lines is not
    valid UTF-8; with ``encoding`` every file is decoded with that charset."""
    if encoding is not None:
        text = F.decode(F.col("value").cast("binary"), encoding)
        return raw.select("file", "_path", "lineno", text.alias("value"))
    per_file = raw.groupBy("_path").agg(F.bool_and(F.is_valid_utf8("value")).alias("_utf8"))
    text = F.when(F.col("_utf8"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    return raw.join(F.broadcast(per_file), "_path").select("file", "_path", "lineno", text.alias("value"))  # one row per file


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip trailing carriage returns; drop lines left empty (a line of blanks stays)."""
    stripped = F.rtrim(F.col("value"), F.lit("\r"))
    return lines.select("file", "_path", "lineno", stripped.alias("line")).where(F.col("line") != "")


def read_export_lines(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Clean, decoded lines of every file under ``path``: file, lineno, line."""
    return clean_lines(decode_lines(read_raw_lines(spark, path), encoding)).drop("_path")


def parse_fields(lines: DataFrame, schema: T.StructType, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Split lines into typed columns.

    An empty field is NULL; every other field is cast to its declared type
    (a field of blanks stays blanks for text). Returns (rows, rejects): rows
    with the declared schema, and rejected lines with file, lineno, line and
    the reason.
    """
    # explode makes the fields a column of their own, so a line is split once and not again for every field
    lines = lines.select("*", F.explode(F.array(F.split("line", sep, -1))).alias("_fields"))
    fields = F.col("_fields")
    n = len(schema.fields)
    raw = [fields.getItem(i) for i in range(n)]
    values = [F.when(r == "", F.lit(None).cast(f.dataType)).otherwise(r.try_cast(f.dataType)).alias(f.name)
              for r, f in zip(raw, schema.fields)]
    oks = [(r == "") | r.try_cast(f.dataType).isNotNull() for r, f in zip(raw, schema.fields)]
    good = (F.size(fields) == n) & reduce(lambda a, b: a & b, oks)
    tagged = lines.select("*", good.alias("_ok"))
    rows = tagged.where(F.col("_ok")).select(*values)
    bad_field = F.filter(F.array(*[F.when(~ok, F.lit(f.name)) for ok, f in zip(oks, schema.fields)]),
                         lambda x: x.isNotNull())
    reason = F.when(F.size(fields) != n, F.concat(F.lit("expected "), F.lit(str(n)), F.lit(" fields, found "),
                                                  F.size(fields).cast("string"))) \
              .otherwise(F.concat(F.lit("bad value in "), F.array_join(bad_field, ",")))
    rejects = tagged.where(~F.col("_ok")).select("file", "lineno", "line", reason.alias("reason"))
    return rows, rejects


def load_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   encoding: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headerless delimited files under ``path`` as typed rows, plus rejected lines.

    ``encoding`` (for example "ISO-8859-1") forces one charset; by default
    each file is detected as UTF-8 or Latin-1.
    """
    return parse_fields(read_export_lines(spark, path, encoding), schema, sep)


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Complete ``df`` to ``schema``: a column the input lacks gets its default
    (or NULL); a column that is present keeps its values, NULL included."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def audit_defaults(load_time: str | None = None) -> dict[str, Column]:
    """Defaults of the audit columns: modification time (the load time, or
    now) and a random row identifier."""
    now = F.lit(load_time).cast("timestamp_ntz") if load_time else F.localtimestamp()
    return {"modifieddate": now, "rowguid": F.expr("uuid()")}
