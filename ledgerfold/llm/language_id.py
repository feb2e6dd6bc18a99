"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed one- to three-letter sequences. A
multinomial logistic regression is fitted with follow-the-regularised-leader
steps, whose elastic-net penalty keeps rare features at zero, on a bounded
sample of labelled documents; document frequencies cover all labelled documents.
A temperature fitted on a part of the sample makes the scores calibrated
probabilities.

Texts that are null or hold no letter are ``und`` with score zero, as is
everything when no labelled document exists. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.llm.text import read_table

FEATURES = 1 << 15
#: Labelled documents of each language that the model is fitted on, at most.
SAMPLE_DOCS = 1_000
PASSES = 3
L1, L2, RATE = 0.5, 1.0, 0.5
_NO_LETTERS = regex.compile(r"\P{L}+")


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text's one- to three-letter sequences, and how often each occurs."""
    letters = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
    hashed = np.concatenate([one * np.uint32(0xC2B2AE3D), two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)]) >> np.uint32(17)
    counts = np.bincount(hashed, minlength=FEATURES)
    index = np.flatnonzero(counts)
    return index, counts[index]


class LanguageModel:
    """Weights by feature and language; ``weigh`` turns counts into a unit TF-IDF vector."""

    def __init__(self, languages: list[str], idf: np.ndarray) -> None:
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((FEATURES, len(languages)))

    def weigh(self, index: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf[index]
        return x / (np.linalg.norm(x) or 1.0)

    def probabilities(self, index: np.ndarray, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights[index] / self.temperature
        p = np.exp(logits - logits.max())
        return p / p.sum()

    def fit(self, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """FTRL over ``rows`` of (language number, index, vector); every fifth row sets the temperature."""
        gradients, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        train, calibrate = [r for i, r in enumerate(rows) if i % 5], rows[::5]
        for _ in range(PASSES):
            for label, index, x in train:
                p = self.probabilities(index, x)
                p[label] -= 1
                g = x[:, None] * p
                z, n = gradients[index], squares[index]
                z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * self.weights[index]
                n += g * g
                gradients[index], squares[index] = z, n
                shrunk = np.sign(z) * np.maximum(np.abs(z) - L1 / len(train), 0)
                self.weights[index] = -shrunk / ((1 + np.sqrt(n)) / RATE + L2 / len(train))

        def loss(temperature: float) -> float:
            self.temperature = temperature
            return -sum(np.log(self.probabilities(i, x)[label] + 1e-12) for label, i, x in calibrate)

        self.temperature = min(np.geomspace(0.05, 5, 30), key=loss)

    def predict(self, text: str | None) -> tuple[str, float]:
        index, counts = ngram_counts(text)
        if not len(index) or not self.languages:
            return "und", 0.0
        p = self.probabilities(index, self.weigh(index, counts))
        return self.languages[int(p.argmax())], float(p.max())


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model fitted on ``labelled`` (doc_id, text, lang)."""
    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs = np.zeros(FEATURES, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                seen[ngram_counts(text)[0]] += 1
                docs += 1
        yield pd.DataFrame({"feature": np.append(np.arange(FEATURES), -1), "n": np.append(seen, docs)})

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [ngram_counts(text) for text in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "doc_id": frame["doc_id"].astype(str), "features": [i.astype(np.int32).tobytes() for i, _ in rows],
                                "counts": [c.astype(np.int32).tobytes() for _, c in rows]})

    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = (labelled.select("text").mapInPandas(frequencies, "feature int, n long")
              .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    seen = {r.feature: r.n for r in counts}
    idf = np.array([np.log((1 + seen.get(-1, 0)) / (1 + seen.get(i, 0))) + 1 for i in range(FEATURES)])
    # Documents are taken in the order of their hashes. All but about twice the sample are left out before they meet in one task.
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    near = (labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang")  # one row per language
            .where(place * F.col("size") < 2 * sample_docs + 100))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (near.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_docs).select("doc_id").distinct())
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").mapInPandas(
        features, "lang string, doc_id string, features binary, counts binary").collect()
    model = LanguageModel(sorted({r.lang for r in sample}), idf)
    rows = []
    for r in sorted(sample, key=lambda r: (hash_order(r.doc_id), r.doc_id)):
        index = np.frombuffer(r.features, np.int32)
        if len(index):
            rows.append((model.languages.index(r.lang), index, model.weigh(index, np.frombuffer(r.counts, np.int32))))
    if rows:
        model.fit(rows)
    return model


def hash_order(doc_id: str) -> int:
    """A fixed shuffle of the sample, so that languages mix."""
    return int.from_bytes(doc_id.encode("utf-8"), "little") * 0x9E3779B97F4A7C15 % (1 << 64)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of ``docs`` (doc_id, text, lang)."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(train(docs.where(~is_held_out(F.col("doc_id"))), sample_docs)))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel([], np.empty(0))
        vars(model).update(shared.value)
        for batch in batches:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang", "score"])

    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    return identify_languages(read_table(spark, folder, "documents"))
