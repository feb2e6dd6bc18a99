"""The quality score finds a few telling words in a large vocabulary. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerfold.llm import quality_rules


def test_a_few_telling_words_are_enough(spark):
    r = random.Random(5)
    words = ["".join(r.choice("abdefgilmnorstu") for _ in range(7)) for _ in range(5_000)]
    clean = [[r.choice(words) for _ in range(200)] for _ in range(600)]
    foul = [[*(r.choice(words) for _ in range(190)), *(f"slur{r.randrange(5)}" for _ in range(10))] for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(clean + foul)], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    kept = {x.doc_id for x in quality_rules.keep_good(docs, labels).collect()}
    assert not kept & set(range(600, 660))
    assert len(kept) >= 0.95 * 600
