"""Near-duplicate texts by SimHash fingerprints and deletion variants.

A text's fingerprint has 64 bits; a bit is set if it is set in over half the
hashes of the text's word shingles.  Two texts are linked if their fingerprints
differ in at most ``max_distance`` bits, and a group is what links connect.

Links are found without comparing all pairs.  The 64 bits are cut into so few
segments that of two linked fingerprints at least one segment differs by one
bit or none.  Each fingerprint is indexed once for every bit, under that bit's
segment with the bit left out: linked fingerprints then meet under an equal
key, and the distance of the whole fingerprints is checked.

Only membership in a group is wanted, so crowded keys need not list their
pairs.  First, fingerprints with an equal segment are compared with the most
typical of them, which gathers the many versions of one text.  After that, only links between different groups are looked for, and the members of
large groups are not compared with each other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from popsynth.llm.components import connected_components
from popsynth.llm.text import map_texts
from popsynth.session import materialize

BITS = 64
HASH_SEED = 42

#: Different fingerprints in a group from which on it counts as large.
LARGE = 64


def simhash(text: str, shingle: int) -> int:
    """The fingerprint of one text as an unsigned integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The id column and ``bits`` (the fingerprint as a signed 64-bit integer) per row."""
    def run(texts: list[str]) -> list[pa.Array]:
        return [pa.array(np.array([simhash(t, shingle) for t in texts], "<u8").view("<i8"))]

    return map_texts(docs, text_column, run, "bits bigint", [id_column]).select("row.*", "bits")


def segment_edges(max_distance: int) -> list[tuple[int, int]]:
    """The segments' first bits and ends: so few that one differs by at most one bit."""
    count = max_distance // 2 + 1
    edges = [BITS * k // count for k in range(count + 1)]
    return list(zip(edges, edges[1:]))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def whole_masks(max_distance: int) -> list[int]:
    """The mask of each segment."""
    return [_signed((1 << high) - (1 << low)) for low, high in segment_edges(max_distance)]


def wildcard_masks(max_distance: int) -> list[int]:
    """For each bit, the mask of its segment without that bit."""
    return [_signed((1 << high) - (1 << low) - (1 << bit))
            for low, high in segment_edges(max_distance) for bit in range(low, high)]


def _keyed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once for every mask, with the ``value`` that the mask leaves."""
    return (fingerprints.withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
            .withColumn("value", F.col("bits").bitwiseAND(F.col("mask"))))


def _sorted_join(df: DataFrame) -> DataFrame:
    """Join ``df`` by sorting both sides.

    A table that grows with the texts stays small on disk for long, and would be
    sent through the driver to every executor.
    """
    return df.hint("merge")


def _close(a: Column, b: Column, max_distance: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= max_distance


def _star_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links to the most typical of the fingerprints that have an equal segment.

    Typical is what shares its segments with many others.  Among the versions of
    one text, that is close to the text they come from, and so close to most.
    """
    key = ["mask", "value"]
    keyed = _keyed(distinct, whole_masks(max_distance))
    shared = keyed.groupBy(*key).count().where("count > 1")
    met = materialize(keyed.join(_sorted_join(shared), key), "shared")
    sharing = met.groupBy("bits").agg(F.sum("count").alias("weight"))
    typical = (met.join(_sorted_join(sharing), "bits").groupBy(*key)
               .agg(F.max(F.struct("weight", "bits"))["bits"].alias("typical")))
    return (met.join(_sorted_join(typical), key).where(F.col("bits") != F.col("typical"))
            .where(_close(F.col("bits"), F.col("typical"), max_distance)).select("bits", "typical"))


def _links_between(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Roots of different groups that have linked members under an equal key."""
    a, b = left.alias("a"), _sorted_join(right).alias("b")
    return (a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.root") != F.col("b.root"))
                   & _close(F.col("a.bits"), F.col("b.bits"), max_distance))
            .select(F.col("a.root").alias("root"), F.col("b.root").alias("other")))


def _groups(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(bits, root) for each of the distinct fingerprints; equal roots mean one group."""
    near = connected_components(_star_links(distinct, max_distance))
    large = near.groupBy("root").count().where(F.col("count") >= LARGE).select("root", F.lit(True).alias("large"))
    marked = materialize(
        distinct.join(_sorted_join(near), distinct["bits"] == near["node"], "left")
        .select("bits", F.coalesce("root", "bits").alias("root")).join(_sorted_join(large), "root", "left")
        .select("bits", "root", F.coalesce("large", F.lit(False)).alias("large")), "marked")

    keyed = _keyed(marked, wildcard_masks(max_distance))
    crowd = keyed.where("large")
    late = _links_between(keyed.where("not large"), keyed, max_distance)
    # Large groups meet each other under few keys.  There, the one with most
    # members is compared with, not from.
    key = ["mask", "value"]
    most = (crowd.groupBy(*key, "root").count().groupBy(*key)
            .agg(F.max(F.struct("count", "root"))["root"].alias("most"), F.count("*").alias("groups"))
            .where("groups > 1").drop("groups"))
    met = materialize(crowd.join(_sorted_join(most), key), "met")
    late = late.union(_links_between(met.where("root != most"), met, max_distance))

    merged = connected_components(late)
    return marked.join(_sorted_join(merged), marked["root"] == merged["node"], "left").select(
        "bits", F.coalesce(merged["root"], marked["root"]).alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id column, ``bits`` (the fingerprint as
    a signed 64-bit integer) and ``component_id``, the smallest id in the
    row's group.  Null texts, and texts without a word, have fingerprint 0 and
    form a group like any other.  A null id never names a group unless all ids
    in it are null.  Repeated rows are kept, and an empty table gives an empty
    result; other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = materialize(marked.groupBy("bits").agg(F.min(id_column).alias("least_id")), "distinct")
    named = distinct.join(_sorted_join(_groups(distinct.select("bits"), max_distance)), "bits")
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = materialize(named.join(_sorted_join(least), "root").select("bits", "component_id"), "names")
    return marked.join(_sorted_join(names), "bits").select(id_column, "bits", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest id.

    Where several rows have that id, those with different texts all stay, and
    one of each repeated text.  Rows without an id cannot be told apart, so all
    of them stay.  The columns are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance, id_column, text_column)
    kept = materialize(groups.where(F.col(id_column) == F.col("component_id"))
                       .groupBy(F.col(id_column).alias("kept_id"))
                       .agg(F.count("*").alias("kept_rows")), "kept")
    same = docs[id_column] == kept["kept_id"]
    # The kept ids grow with the documents, so they are shuffled at every size.
    single = docs.join(kept.where(kept["kept_rows"] == 1).hint("shuffle_hash"), same, "left_semi")
    repeated = docs.join(_sorted_join(kept.where(kept["kept_rows"] > 1)), same, "left_semi")
    return (single.union(repeated.dropDuplicates([id_column, text_column]))
            .union(docs.where(docs[id_column].isNull())))
