"""SimHash near-duplicates: 64-bit fingerprints, pivot distances and components.

Equal fingerprints are merged first. Two fingerprints that differ in at most
three bits agree on at least three of six bit blocks, so equal block triples
find every candidate pair. Each fingerprint carries its Hamming distances to
eight fixed reference fingerprints; since distances obey the triangle
inequality, a pair whose distances to any reference differ by more than the
allowed bits is discarded, and only survivors are compared bit by bit.

A null or empty text has fingerprint zero, linked like any other. Repeated rows
of a doc_id are copies of one document. Rows without a doc_id get a fingerprint
and no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.components import connected_components
from ledgerfold.llm.text import read_table
from ledgerfold.session import run_folder

SHINGLE = 3
MAX_BITS = 3
SEED = 42
PIVOTS = 8
#: Bits of the value at each byte position, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned SimHash over word shingles: a bit is set if most shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), map(b" ".join, runs)), np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and signed 64-bit ``fp`` of every row."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = np.array([fingerprint(t, shingle) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fp": fps.view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(batches, f"doc_id {id_type}, fp bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _block_masks(max_bits: int) -> list[int]:
    """Masks over half of 2 * max_bits bit blocks; close fingerprints agree under at least one."""
    edges = [64 * i // (2 * max_bits) for i in range(2 * max_bits + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, max_bits)]


def close_pairs(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (fp_a, fp_b) of distinct fingerprints in ``fps`` that differ in 1 to ``max_bits`` bits."""
    masks = _block_masks(max_bits)
    references = [_signed(xxhash.xxh64_intdigest(f"pivot {i}".encode())) for i in range(PIVOTS)]
    distances = [F.shiftleft(F.bit_count(F.col("fp").bitwiseXOR(F.lit(r))).cast("bigint"), 8 * i) for i, r in enumerate(references)]
    table = distances[0]
    for d in distances[1:]:
        table = table.bitwiseOR(d)
    keys = F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))
    probes = fps.select("fp", table.alias("pivots")).select("fp", "pivots", F.posexplode(keys).alias("mask", "key"))
    a = probes.select(*(F.col(c).alias(f"{c}_a") for c in probes.columns))
    b = probes.select(*(F.col(c).alias(f"{c}_b") for c in probes.columns))

    def coordinate(side: str, i: int) -> Column:
        return F.shiftright(F.col(side), 8 * i).bitwiseAND(F.lit(127))

    near = F.lit(True)
    for i in range(PIVOTS):
        near = near & (F.abs(coordinate("pivots_a", i) - coordinate("pivots_b", i)) <= max_bits)
    difference = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    first_mask = F.coalesce(*(F.when(difference.bitwiseAND(F.lit(m)) == 0, i) for i, m in enumerate(masks)))
    return a.join(b, (F.col("mask_a") == F.col("mask_b")) & (F.col("key_a") == F.col("key_b")) & (F.col("fp_a") < F.col("fp_b"))
                  & near & (F.bit_count(difference) <= max_bits) & (first_mask == F.col("mask_a"))).select("fp_a", "fp_b")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``fp`` and ``component_id``, the smallest doc_id reachable over close fingerprints."""
    spark = docs.sparkSession
    fingerprints(docs, shingle).write.parquet(path := run_folder(spark, "fingerprints"))
    marked = spark.read.parquet(path)
    distinct = marked.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = (close_pairs(distinct, max_bits)
             .join(distinct.select(F.col("fp").alias("fp_a"), F.col("first_id").alias("a")), "fp_a")
             .join(distinct.select(F.col("fp").alias("fp_b"), F.col("first_id").alias("b")), "fp_b").select("a", "b"))
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    groups = distinct.join(linked, "first_id", "left").select("fp", F.coalesce("component", "first_id").alias("component_id"))
    return (marked.join(groups, "fp", "left")
            .select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows of ``docs`` without near-duplicates of a smaller doc_id; rows without a doc_id stay."""
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
