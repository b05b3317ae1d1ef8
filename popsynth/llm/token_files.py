"""Token files: blocks of ids as compressed byte planes, with an index.

The documents' ids, in order of document id, are one long sequence.  It is cut
into blocks of a fixed number of ids.  A block is transposed into four byte
planes: first the lowest byte of every id, then the next, and so on.  High
bytes of token ids are mostly equal, so their planes shrink to almost nothing.
Each plane is one zstandard frame.

A folder of token files holds two Parquet tables:

- ``blocks``: ``part``, ``block``, ``first`` (the part's ids before it),
  ``n_ids``, ``documents`` (those that begin in it) and ``planes``.
- ``index``: one row per block with ``start``, its place in the whole
  sequence.  It is written last, so an unfinished folder has none.

Every part is the work of one task and holds a range of document ids, so no
task needs more than a block and a document at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth.llm.packing import encoder
from popsynth.llm.text import in_chunks

#: Ids in a block.
BLOCK = 1 << 16
LEVEL = 3

DOCUMENTS = pa.list_(pa.struct([("id", pa.int64()), ("begin", pa.int64()), ("n_tokens", pa.int64())]))


def to_planes(ids: bytes, compressor: zstandard.ZstdCompressor) -> list[bytes]:
    """Little-endian unsigned 32-bit ids as four compressed byte planes, lowest bytes first."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return [compressor.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(expand(p), np.uint8) for p in planes], axis=1).tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block: int = BLOCK,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts and write their ids to the new folder ``path``.

    ``end_id`` follows each document, so a null or empty text is one id.  Ids
    ascend, nulls first; repeated ids keep the order of their rows.  An empty
    table gives files without blocks.  Other columns are ignored.  Every
    executor must be able to read ``tokenizer_file``.
    """
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(docs[id_column].cast("bigint").alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce(docs[text_column], F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, compressor = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=LEVEL)
        held, begun = bytearray(), []  # ids and documents of the next block
        number = first = total = 0

        def blocks(least: int) -> Iterator[pa.RecordBatch]:
            """Blocks from the front of what is held, while it has ``least`` ids."""
            nonlocal number, first, begun
            while len(held) >= 4 * least:
                ids = bytes(held[:4 * block])
                del held[:4 * block]
                after = first + len(ids) // 4
                here = [d for d in begun if d[1] < after]
                begun = begun[len(here):]
                made = [dict(zip(("id", "begin", "n_tokens"), d, strict=True)) for d in here]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([number]), pa.array([first]), pa.array([len(ids) // 4]),
                     pa.array([made], DOCUMENTS), pa.array([to_planes(ids, compressor)], pa.list_(pa.binary()))],
                    names=["part", "block", "first", "n_ids", "documents", "planes"])
                number, first = number + 1, after

        for batch in in_chunks(batches):
            texts = encoder(tokenizer_file).encode(batch.column("text").to_pylist())
            for key, ids in zip(batch.column("id").to_pylist(), texts, strict=True):
                begun.append((key, total, len(ids) // 4 + 1))
                total += len(ids) // 4 + 1
                held += ids
                held += end
                if len(held) >= 4 * block:
                    yield from blocks(block)
        if held:
            yield from blocks(1)

    ordered.mapInArrow(run, "part bigint, block bigint, first bigint, n_ids bigint, documents array<struct<"
                            "id: bigint, begin: bigint, n_tokens: bigint>>, planes array<binary>"
                       ).write.option("compression", "none").parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    # One number per part, that is per task that wrote.
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    parts = docs.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part bigint, start bigint")
    (blocks.join(parts, "part").select("part", "block", (F.col("start") + F.col("first")).alias("start"), "n_ids")
     .write.parquet(f"{path}/index"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``token_ids`` (binary, little-endian unsigned 32-bit
    integers).  Only compressed blocks are shuffled.
    """
    index = spark.read.parquet(f"{path}/index").select("part", "block", "start")
    blocks = spark.read.parquet(f"{path}/blocks").join(index, ["part", "block"])
    parts = (index.agg(F.max("part")).first()[0] or 0) + 1
    ordered = (blocks.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "block")
               .select("first", "start", "documents", "planes"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at, waiting = bytearray(), 0, []  # ids from place ``at`` of the part on
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                if not waiting:
                    held, at = bytearray(), block["first"]
                held += from_planes(block["planes"])
                waiting += ((d["id"], d["begin"], d["n_tokens"]) for d in block["documents"])
                have, before = at + len(held) // 4, block["start"] - block["first"]
                done = [d for d in waiting if d[1] + d[2] <= have]
                waiting = waiting[len(done):]
                ids = [bytes(held[4 * (b - at):4 * (b - at + n)]) for _, b, n in done]
                if waiting:
                    del held[:4 * (waiting[0][1] - at)]
                    at = waiting[0][1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d[0] for d in done], pa.int64()), pa.array([before + d[1] for d in done], pa.int64()),
                     pa.array([d[2] for d in done], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "start", "n_tokens", "token_ids"])

    return ordered.mapInArrow(run, "id bigint, start bigint, n_tokens bigint, token_ids binary")


def read_span(spark: SparkSession, path: str, start: int, count: int) -> bytes:
    """``count`` ids from place ``start`` of the whole sequence, as a trainer draws them.

    The index names the blocks, and only these are read.  A span past the end is shorter.
    """
    index = spark.read.parquet(f"{path}/index")
    found = index.where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    rows = found.select("part", "block", "start").collect()
    if not rows:
        return b""
    places = {(r.part, r.block): r.start for r in rows}
    wanted = F.struct("part", "block").isin(*(F.struct(F.lit(p).cast("bigint"), F.lit(b).cast("bigint"))
                                              for p, b in places))
    blocks = spark.read.parquet(f"{path}/blocks").where(
        F.col("part").isin(*{p for p, _ in places}) & F.col("block").isin(*{b for _, b in places}) & wanted)
    planes = {places[r.part, r.block]: r.planes for r in blocks.select("part", "block", "planes").collect()}
    ids = b"".join(from_planes(planes[s]) for s in sorted(planes))
    skip = start - min(planes)
    return ids[4 * skip:4 * (skip + count)]
