"""Document fingerprints by one-permutation MinHash, in column expressions only.

Every five-word shingle of a text is hashed once.  The hash's high bits choose
one of 128 bins, and each bin keeps its smallest hash.  A bin that stays empty
copies a filled one: each bin has its own random order of all bins, the same
for all texts, and takes the first that is filled (optimal densification).
Only four bits of each bin are stored, as one hexadecimal digit.  A copy is
hashed again with its own bin, so that bins which copy the same hash store
different bits: else short texts would agree everywhere by chance.

Two fingerprints agree in a bin as often as the texts share shingles, and in
one of sixteen cases by chance; ``likeness`` corrects for the latter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BINS = 128
CHANCE = 1 / 16

SPACE = r"[\x20\x09-\x0D]+"


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - (BINS - 1).bit_length())


def with_fingerprint(docs: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the fingerprint of ``text_column``: 128 hexadecimal digits.

    Texts of fewer words than a shingle have one shingle of all their words.
    All texts without a word share one fingerprint; a null text is such a text.
    Equal texts have equal fingerprints.  All other columns stay as they are;
    one called ``name`` is replaced.
    """
    words, hashes, least = "words", "hashes", "least"
    text = F.btrim(F.coalesce(docs[text_column], F.lit("")), F.lit(" \t\n\v\f\r"))
    kept = [c for c in docs.columns if c != name]
    docs = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    docs = docs.withColumn(words, F.transform(F.split("text", SPACE), lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    docs = docs.withColumn(hashes, F.sort_array(F.transform(
        starts, lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE))))))
    # In the sorted hashes, the first of each bin is its smallest.
    docs = docs.withColumn(least, F.filter(hashes, lambda h, i: (i == 0) | (
        _bin(h) != _bin(F.get(F.col(hashes), i - 1)))))

    def borrowed(k: Column) -> Column:
        ranked = F.transform(least, lambda h: F.xxhash64(k, _bin(h)).bitwiseAND(F.lit(-16))
                             .bitwiseOR(F.xxhash64(h, k).bitwiseAND(F.lit(15))))
        return F.array_min(ranked).bitwiseAND(F.lit(15))

    every_bin = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))
    filled = F.map_from_arrays(F.transform(least, _bin),
                               F.transform(least, lambda h: h.bitwiseAND(F.lit(15))))
    # The map is an array's only element, so it is built once and not for every bin.
    digits = F.transform(F.array(filled), lambda low: F.array_join(F.transform(
        every_bin, lambda k: F.hex(F.coalesce(F.try_element_at(low, k), borrowed(k)))), ""))
    return docs.select("row", F.lower(digits[0]).alias("digits")).select("row.*", F.col("digits").alias(name))


def likeness(a: str, b: str) -> Column:
    """The estimated share of common shingles of two fingerprint columns, from 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(BINS))
    same = F.size(F.filter(places, lambda i: F.substr(F.col(a), i, F.lit(1)) == F.substr(F.col(b), i, F.lit(1))))
    return F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))
