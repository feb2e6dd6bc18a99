"""Token counts of whole texts under a byte-level BPE tokenizer.

BPE never merges across pre-tokens, so a text's length is the sum of its
pre-tokens' lengths. A first pass lets every task report its most frequent
words; the pre-tokens of the most frequent of all, with their lengths, form a
compact table that is broadcast. The counting pass looks pre-tokens up there, then among those
its worker has met, and encodes only what neither holds. No pre-token is shuffled
for the count.

Added tokens of the tokenizer, such as an end-of-text mark, count as one token
where a text spells them out. Texts with letters or digits newer than the Unicode
version that the tokenizer may know are encoded whole, as their cuts can't be told
beforehand. A null text counts as empty. Repeated rows are counted alike, and further
columns are ignored.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerfold.llm.text import read_table

TABLE_SIZE = 50_000
#: Words that each task reports for the table.
REPORTED = 5_000
#: Lengths that a worker keeps before it starts afresh.
CACHE_SIZE = 200_000
#: Texts whose unknown pre-tokens are encoded together.
TEXTS_AT_ONCE = 200
TOKEN_LIMIT = 1024
#: How byte-level BPE vocabularies of this family cut text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _newer_characters() -> Callable[[str], bool]:
    """Tells whether a text has letters or digits that the pattern module knows and Python's own, older tables don't."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    newer = [ord(c) for c in known if unicodedata.category(c) == "Cn"]
    if not newer:
        return lambda text: False
    starts = [c for c, before in zip(newer, [-1, *newer]) if c != before + 1]
    ends = [c for c, after in zip(newer, [*newer[1:], -1]) if c != after - 1]
    search = re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)) + "]").search
    candidates = regex.compile(f"[{chr(newer[0])}-{chr(sys.maxunicode)}]+").findall  # one range is found much faster than many
    return lambda text: bool(search("".join(candidates(text))))


def _splitter(tokenizer: Tokenizer):
    """A function that cuts a text into pre-tokens; added tokens stay whole."""
    added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    find = regex.compile(PRE_TOKENS).findall
    marks = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def split(text: str) -> list[str]:
        if not marks or not marks.search(text):
            return find(text)
        parts = marks.split(text)
        return [t for i, part in enumerate(parts) for t in ([part] if i % 2 else find(part))]
    return split


def frequent_lengths(docs: DataFrame, model: str, size: int = TABLE_SIZE) -> dict[str, int]:
    """Token counts of the pre-tokens in the corpus's ``size`` most frequent words."""
    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(text.split())
                if len(seen) > CACHE_SIZE:
                    seen = Counter(dict(seen.most_common(CACHE_SIZE // 4)))
        yield pd.DataFrame(seen.most_common(REPORTED), columns=["word", "n"])

    counts = docs.select("text").where("text IS NOT NULL").mapInPandas(report, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    tokenizer = Tokenizer.from_str(model)
    split = _splitter(tokenizer)
    tokens = list({t for r in top.select("word").collect() for t in split(f" {r.word}")})
    encoded = tokenizer.encode_batch_fast(tokens, add_special_tokens=False)
    return dict(zip(tokens, map(len, encoded)))


def count_tokens(docs: DataFrame, tokenizer_path: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for every row of ``docs``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(f.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.to_str()
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, model))

    @F.pandas_udf("long")
    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Tokenizer.from_str(model)
        split, frequent, met = _splitter(encoder), table.value, {}
        has_newer = _newer_characters()
        for batch in batches:
            counts = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                if len(met) > CACHE_SIZE:
                    met.clear()
                texts = batch[start:start + TEXTS_AT_ONCE]
                whole = [not text.isascii() and has_newer(text) for text in texts]
                parts = [[] if odd else split(text) for text, odd in zip(texts, whole)]
                new = list({t for tokens in parts for t in tokens if t not in frequent and t not in met})
                met.update(zip(new, map(len, encoder.encode_batch_fast(new, add_special_tokens=False))))
                counts += [len(encoder.encode(text, add_special_tokens=False)) if odd else sum(frequent.get(t) or met[t] for t in tokens)
                           for text, odd, tokens in zip(texts, whole, parts)]
            yield pd.Series(counts, dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), lengths(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > token_limit))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, with TOKENIZER_DIR naming the vocabulary's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
