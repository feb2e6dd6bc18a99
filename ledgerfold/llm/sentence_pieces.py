"""SentencePiece encoding and decoding with a BPE vocabulary.

No piece reaches over the end of a word, so each worker segments a word once and
looks it up afterwards, also in its later tasks. Within a word the neighbouring symbols whose
union is the best-scored piece merge first, the leftmost of equals, as the
vocabulary was trained; characters outside the vocabulary become their UTF-8
bytes. Decoding joins pieces and bytes again and restores the text exactly.

A null text has no pieces and decodes to an empty text. Repeated rows are
encoded alike.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm.text import read_table

SPACE = "▁"
#: Distinct words that a worker remembers in each of two generations.
CACHE_SIZE = 80_000
#: Texts whose results are handed over together, which bounds a worker's memory.
TEXTS_AT_ONCE = 500
LONG_WORD = 1_000
#: Units that no piece reaches beyond: blanks, marks and digits, then letters.
WORDS = re.compile(r" *(?:[^\w \n]|[\d_²³¹])*[^\W\d_²³¹]+| *(?:[^\w \n]|[\d_²³¹])+|\n| +")


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def read_pieces(vocabulary: bytes) -> tuple[dict[str, int], dict[str, float], list[int], list[str | int]]:
    """What a vocabulary file holds: id and merge cost by piece, ids of the 256 bytes, and text (or byte value) by id."""
    model = SentencePieceProcessor(model_proto=vocabulary)
    ids, costs, byte_ids, texts = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(int(piece[3:5], 16))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append("")
        else:
            text = piece.replace(SPACE, " ")
            if len(WORDS.findall(text)) != 1:
                raise ValueError(f"piece {piece!r} reaches over a word's end")
            ids[piece], costs[piece] = i, -model.get_score(i)
            texts.append(text)
    return ids, costs, byte_ids, texts


def segment(word: str, costs: dict[str, float]) -> list[str]:
    """``word`` cut into pieces and single unknown characters."""
    if len(word) > LONG_WORD:
        return _segment_long(word, costs)
    symbols = list(word)
    offers = [costs.get(x + y, math.inf) for x, y in zip(symbols, symbols[1:])]
    while offers and (best := min(offers)) < math.inf:
        i = offers.index(best)
        symbols[i] += symbols.pop(i + 1)
        del offers[i]
        if i:
            offers[i - 1] = costs.get(symbols[i - 1] + symbols[i], math.inf)
        if i < len(offers):
            offers[i] = costs.get(symbols[i] + symbols[i + 1], math.inf)
    return symbols


def _segment_long(word: str, costs: dict[str, float]) -> list[str]:
    """The same cut, with a heap of possible merges so that time stays near linear in the length."""
    symbols: list[str | None] = list(word)
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    merges: list[tuple[float, int, str]] = []

    def offer(left: int) -> None:
        right = after[left]
        if left >= 0 and right < len(symbols):
            union = symbols[left] + symbols[right]
            if union in costs:
                heapq.heappush(merges, (costs[union], left, union))

    for i in range(len(symbols) - 1):
        offer(i)
    while merges:
        _, left, union = heapq.heappop(merges)
        right = after[left]
        if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != union:
            continue
        symbols[left], symbols[right], after[left] = union, None, after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    return [s for s in symbols if s is not None]


class WordCache(dict[str, bytes]):
    """Piece ids by word, as the bytes of 32-bit integers, encoded on first sight; words not met for a whole generation are forgotten."""

    def __init__(self, encode_word: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode_word, self.older = encode_word, {}

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.older.get(word) or self.encode_word(word)
        return ids

    def trim(self, size: int = CACHE_SIZE) -> None:
        if len(self) > size:
            self.older = dict(self)
            self.clear()


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its piece ids, which remembers the words it meets."""
    ids_by_piece, costs, byte_ids, _ = read_pieces(vocabulary)

    def encode_word(word: str) -> bytes:
        out: list[int] = []
        for s in segment(word.replace(" ", SPACE), costs):
            out += [ids_by_piece[s]] if s in ids_by_piece else [byte_ids[b] for b in s.encode("utf-8")]
        return array("i", out).tobytes()

    met = WordCache(encode_word)

    def encode(text: str | None) -> np.ndarray:
        met.trim()
        words = WORDS.findall(f" {text}") if text else []
        return np.frombuffer(b"".join(map(met.__getitem__, words)), np.int32)
    return encode


def decoder(vocabulary: bytes) -> Callable[[np.ndarray | None], str]:
    """A function from piece ids to the text they stand for."""
    raw = [bytes([t]) if isinstance(t, int) else t.encode("utf-8") for t in read_pieces(vocabulary)[3]]

    def decode(ids: np.ndarray | None) -> str:
        return b"".join(map(raw.__getitem__, () if ids is None else ids.tolist())).decode("utf-8", "replace").removeprefix(" ")
    return decode


def _in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch[start:start + TEXTS_AT_ONCE]


def piece_ids(text: Column, model_path: str) -> Column:
    """The ids of a text's pieces, as an array of int."""
    vocabulary = read_model(model_path)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(vocabulary)
        for batch in _in_parts(batches):
            yield pd.Series([encode(text) for text in batch], dtype=object)
    return ids(text)


def decoded(ids: Column, model_path: str) -> Column:
    """The text that an array of piece ids stands for."""
    vocabulary = read_model(model_path)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = decoder(vocabulary)
        for batch in batches:
            yield pd.Series([decode(row) for row in batch], dtype=object)
    return texts(ids)


def checked_pieces(text: Column, model_path: str) -> Column:
    """A struct of piece_ids and round_trip: whether decoding them gives the text back."""
    vocabulary = read_model(model_path)

    @F.pandas_udf("piece_ids array<int>, round_trip boolean")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, decode = encoder(vocabulary), decoder(vocabulary)
        for batch in _in_parts(batches):
            rows = [encode(text) for text in batch]
            same = [decode(row) == (text or "") for row, text in zip(rows, batch)]
            yield pd.DataFrame({"piece_ids": pd.Series(rows, dtype=object), "round_trip": same})
    return both(text)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``piece_ids``, the pieces of ``text``."""
    return docs.select(*(c for c in docs.columns if c != "piece_ids"), piece_ids(F.col("text"), model_path).alias("piece_ids"))


def piece_model() -> str:
    """The vocabulary's path in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives the text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", checked_pieces(F.col("text"), piece_model()).alias("found"))
    return docs.select("doc_id", F.size("found.piece_ids").cast("long").alias("n_pieces"), "found.piece_ids", "found.round_trip")
