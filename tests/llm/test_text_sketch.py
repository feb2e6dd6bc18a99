"""Text sketches against exact shingle sets. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerfold.llm.text_sketch import HASH_BITS, SCALE, as_text, containment, with_sketch

R = random.Random(9)
WORDS = ["".join(R.choice("abdefgilmnorstu") for _ in range(6)) for _ in range(3000)]


def test_containment_of_unequal_texts(spark):
    long = [R.choice(WORDS) for _ in range(20_000)]
    pairs = [(long, long[5000:7000], 1.0), (long, long[:1000] + [R.choice(WORDS) for _ in range(1000)], 0.5),
             (long, [R.choice(WORDS) for _ in range(2000)], 0.0), (["one", "two"], ["one", "two"], 1.0), ([], [], 1.0), ([], ["one"], 0.0)]
    rows = spark.createDataFrame([(" ".join(a), " \n".join(b), share) for a, b, share in pairs], "a string, b string, share double")
    both = with_sketch(with_sketch(rows, "a", "sa"), "b", "sb")
    for r in both.select("share", containment(F.col("sa"), F.col("sb")).alias("got")).collect():
        assert abs(r.got - r.share) < 0.12


def test_sketches_merge_and_grow_with_their_texts(spark):
    text = " ".join(R.choice(WORDS) for _ in range(8000))
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (3, " \t\n", ""), (4, "word", ""), (5, "a b c d e", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sketch string")
    got = with_sketch(docs).withColumn("printed", as_text(F.col("sketch"))).orderBy("doc_id").collect()
    sizes = [len(r.sketch) for r in got]
    assert got[0] == got[1] and abs(sizes[0] - 8000 / SCALE) < 150 and sizes[2:] == [0, 0, 1, 1]
    assert all(len(r.printed) == len(r.sketch) * HASH_BITS // 4 for r in got)
    assert all(h < (1 << HASH_BITS) // SCALE for h in got[0].sketch) and got[0].sketch == sorted(set(got[0].sketch))
    assert with_sketch(docs.where("false")).columns == docs.columns
