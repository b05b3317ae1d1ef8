"""Shards by fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into a fixed number of slots, many more than there are
shards.  Only the bytes of each slot decide which shard it belongs to.  The
map from slots to shards is a small table with a version.  Rebalancing edits
it: a few slots move, and all other records stay where they are.

The map has one row per slot, so its size depends on the number of slots and
never on the data.  That makes it safe to plan on the driver and to broadcast.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot; ``records`` has ``virtual_slot`` and ``size``."""
    found = dict(records.groupBy("virtual_slot").agg(F.sum("size")).collect())
    return [found.get(s) or 0 for s in range(slots)]


def first_map(sizes: list[int], shards: int) -> list[int]:
    """The shard of each slot: the heaviest slots first, each to the lightest shard."""
    load = [(0, 0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        used, held, shard = heapq.heappop(load)
        out[slot] = shard
        heapq.heappush(load, (used + sizes[slot], held + 1, shard))
    return out


def rebalanced_map(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a map for new slot sizes or a new number of shards, moving few slots.

    Slots of shards that no longer exist move first.  Then the fullest shard
    gives the emptiest one its largest slot that still evens them out, until
    no such slot is left.
    """
    out, load = list(shard_of), [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            load[shard] += sizes[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        out[slot] = shard
        load[shard] += sizes[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        put(slot, min(range(shards), key=lambda k: (load[k], k)))
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        fits = [s for s in held[full] if 0 < sizes[s] <= gap // 2]
        if not fits:
            return out
        slot = max(fits, key=lambda s: (sizes[s], -s))
        held[full].remove(slot)
        load[full] -= sizes[slot]
        put(slot, empty)


def save_map(spark: SparkSession, path: str, shard_of: list[int], version: int) -> None:
    """Add a version of the map to the table at ``path``; a version is written once."""
    rows = [(version, slot, shard) for slot, shard in enumerate(shard_of)]
    (spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1)
     .write.parquet(f"{path}/map_version={version}"))


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The slots and shards of one version."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/map_version={version}")


def sized_records(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  overhead: int = 8, slots: int = SLOTS) -> DataFrame:
    """The id column, ``size`` in bytes, ``text_crc32`` and ``virtual_slot`` of each row.

    A null text has no bytes beside the overhead.  The id alone decides the
    slot, so a changed text stays in its shard; rows without an id are spread
    by their text.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    key = F.coalesce(docs[id_column].cast("string"), F.concat(F.lit("text:"), text))
    return docs.select(docs[id_column],
                       (F.octet_length(text) + overhead).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       slot_of(key, slots).alias("virtual_slot"))


def place(records: DataFrame, slot_map: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Give each record its ``shard`` and ``position``, gapless from 0 in the shard.

    Positions follow the slots, then the ids.  Each slot numbers its own
    records, after the records of the shard's earlier slots.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(counts, slot_map["slot"] == counts["virtual_slot"])
              .select("slot", "shard", "version",
                      F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("virtual_slot").orderBy(id_column, "text_crc32")
    return (records.withColumn("rank", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), F.col("virtual_slot") == F.col("slot"))
            .select(id_column, "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("first") + F.col("rank")).alias("position"),
                    F.col("version").alias("map_version")))
