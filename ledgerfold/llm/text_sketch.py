"""Threshold-scaled text fingerprints: every shingle hash below a fixed share of the hash range is kept.

A hash is kept or left out whatever else a text holds, so sketches grow with their
texts, the sketch of several texts is the union of theirs, and the share of a
short text that a much longer one contains shows in their sketches. Shingles are
runs of five words; a shorter text is one shingle, and one without words has none.
A text whose shingles all lie above the limit keeps its least hash, so that only
texts without words have an empty sketch.

A null text is empty. Equal texts have equal sketches, also in repeated rows.
Columns named like the results are replaced, all others passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.text import blank_words

#: One of so many shingle hashes is kept.
SCALE = 8
#: Bits of a hash.
HASH_BITS = 48


def _joined(hashes: str, later: str, step: int) -> Column:
    """Hashes of each element of ``hashes`` and the one of ``later`` that stands ``step`` places behind it.

    ``later`` is used twice, or Spark would compute it anew for every element.
    """
    pairs = F.greatest(F.size(later) - step, F.lit(0))
    return F.transform(F.slice(hashes, F.lit(1), pairs), lambda x, i: F.xxhash64(x, F.get(later, i + step)))


def with_sketch(docs: DataFrame, text: str = "text", sketch: str = "sketch", scale: int = SCALE) -> DataFrame:
    """Adds the sketch of column ``text``, a sorted array of whole numbers.

    The hash of a five-word shingle is put together from those of two and four
    words, so the work per word doesn't depend on the shingle's length.
    """
    one, two, four = (f"{sketch}_{n}_words" for n in (1, 2, 4))
    limit = F.lit((1 << HASH_BITS) // scale)
    five = F.when(F.size(one) >= 5, _joined(four, one, 4)).when(F.size(one) > 0, F.array(F.xxhash64(one)))
    hashes = F.transform(F.coalesce(five, F.array().cast("array<bigint>")), lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    kept = F.filter(sketch, lambda h: h < limit)
    least = F.filter(F.array(F.array_min(sketch)), lambda h: h.isNotNull())
    return (docs.withColumn(one, F.transform(blank_words(F.col(text)), lambda w: F.xxhash64(w)))
            .withColumn(two, _joined(one, one, 1))
            .withColumn(four, _joined(two, two, 2))
            .withColumn(sketch, hashes).drop(one, two, four)
            .withColumn(sketch, F.sort_array(F.array_distinct(F.when(F.size(kept) > 0, kept).otherwise(least)))))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other holds too; 1 for two texts without words."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise(F.when(F.size(a) == F.size(b), 1.0).otherwise(0.0)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string: a hexadecimal number of fixed length per hash, in ascending order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")
