"""Integrity checks, order totals, deletes, clustered storage, keys and tree paths."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from ledgerfold.functions.hierarchy import decode_path
from ledgerfold.sources.tables import Source


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return Source(spark, folder), oracle.duck(folder)


def test_dense_keys_across_many_partitions(spark):
    from ledgerfold.operators.keys import dense_keys
    ids = spark.range(0, 5000, 7).select((F.col("id") * 3).alias("k"))
    keyed = dense_keys(ids, ["k"], "id", partitions=13).orderBy("k").collect()
    assert [r.id for r in keyed] == list(range(1, len(keyed) + 1))


def test_hierarchy_vectors(spark):
    vectors = {"58": "/1/", "5AC0": "/1/1/", "6AC0": "/2/1/", "7C20": "/3/4/", "84": "/4/", "A2": "/8/",
               "C110": "/16/", "E00440": "/80/", "52C0": "/1.1/", "F0": "/", "5ac0": "/1/1/", None: "/"}
    df = spark.createDataFrame([(k,) for k in vectors], "node string")
    got = {r.node: r.path for r in df.select("node", decode_path("node").alias("path")).collect()}
    assert got == vectors


def _decode_by_hand(node):
    """The token rules applied step by step, as a brute-force check."""
    if node is None:
        return "/"
    bits = "".join(format(int(ch, 16), "04b") for ch in node).rstrip("0")
    layouts = [("01", "vv", 0), ("100", "vv", 4), ("101", "vvv", 8), ("110", "vv-v-vvv", 16),
               ("1110", "vvv-vvv-v-vvv", 80)]
    path, i = "/", 0
    while True:
        for prefix, layout, offset in layouts:
            if bits.startswith(prefix, i) and len(bits) - i >= len(prefix) + len(layout) + 1:
                body = bits[i + len(prefix): i + len(prefix) + len(layout)]
                value = int("".join(b for b, c in zip(body, layout) if c == "v"), 2) + offset
                end = bits[i + len(prefix) + len(layout)]
                path += f"{value}{'/' if end == '1' else '.'}"
                i += len(prefix) + len(layout) + 1
                break
        else:
            return path
