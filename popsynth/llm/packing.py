"""Packing by powers of two: no training sequence crosses documents.

Each document's tokens are cut into pieces whose lengths are powers of two:
first as many full sequences as fit, then one piece for each bit that is set
in what remains.  Every piece is a sequence by itself, so there is neither
padding nor a border inside a sequence.  Pieces of one length form a bucket,
from which a trainer draws batches of equal shape.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from popsynth.llm.text import map_texts

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_000_000


class WordEncoder:
    """Encodes text with a tokenizer that never joins what white space parts.

    The ids of a text are those of its words in turn.  Each worker keeps the
    ids of the words that it has met, and the library encodes new ones.
    """

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        self.packed: dict[bytes, bytes] = {}
        # A special token parts texts wherever it stands, so new words can go
        # to the library as one text with such a token between them.
        special = self.library.get_added_tokens_decoder()
        self.mark_id, mark = next((i, t) for i, t in special.items() if t.special)
        self.mark = mark.content.encode()
        normalizer = self.library.normalizer
        self.one_case = normalizer is not None and normalizer.normalize_str("Az") == "az"

    def _ids(self, text: bytes) -> np.ndarray:
        found = self.library.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        ids = self._ids(self.mark.join(words))
        marks = np.flatnonzero(ids == self.mark_id)
        data = ids.tobytes()
        starts, ends = [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(data)]
        self.packed.update((w, data[i:j]) for w, i, j in zip(words, starts, ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        packed = self.packed
        split = [(t.encode().lower() if self.one_case else t.encode()).split() for t in texts]
        if len(packed) >= REMEMBERED:
            packed.clear()
        new = set().union(*split).difference(packed)
        for word in [w for w in new if self.mark in w]:
            packed[word] = self._ids(word).tobytes()
            new.remove(word)
        new = list(new)
        for at in range(0, len(new), 10_000):
            self._learn(new[at:at + 10_000])
        return [b"".join(map(packed.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer, built once per worker."""
    return WordEncoder(tokenizer_file)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first, that add up to ``tokens``; none over ``longest``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut each document's tokens into sequences of power-of-two length.

    ``longest`` is a power of two.  Returns one row per piece: the id column,
    ``start`` (the document's tokens before it), ``length``, ``token_ids``
    (binary, little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` (its own for each piece) and ``offset`` (0: a piece begins
    its sequence).  ``end_id`` ends each document, so an empty or null text
    gives one piece of one token.  Null and repeated ids stay as they are; an
    empty table gives an empty result; other columns are ignored.  Every
    executor must be able to read ``tokenizer_file``.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def run(texts: list[str]) -> list[pa.Array]:
        pieces = []
        for ids in encoder(tokenizer_file).encode(texts):
            ids += end
            start, own = 0, []
            for length in piece_lengths(len(ids) // 4, longest):
                own.append((start, length, ids[4 * start:4 * (start + length)]))
                start += length
            pieces.append(own)
        flat = [x for own in pieces for x in own]
        fields = [pa.array([x[i] for x in flat], kind)
                  for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    fields, names=["start", "length", "token_ids"])),
                pa.array([own[-1][0] + own[-1][1] for own in pieces], pa.int64())]

    schema = "pieces array<struct<start: bigint, length: bigint, token_ids: binary>>, doc_tokens bigint"
    return (map_texts(docs, text_column, run, schema, [id_column])
            .select("row.*", "doc_tokens", F.explode("pieces").alias("piece"))
            .select(id_column, "piece.*", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("bigint").alias("offset")))


def read_length_buckets(spark: SparkSession, path: str, length: int | None = None, id_column: str = "doc_id",
                        id_type: str = "bigint") -> DataFrame:
    """The pieces that ``write_length_buckets`` wrote, of one length if given: only that folder is read."""
    pieces = spark.read.schema(f"{id_column} {id_type}, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
                               "sequence_id bigint, offset bigint, bucket bigint").parquet(path)
    return (pieces if length is None else pieces.where(F.col("bucket") == length)).drop("bucket")


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces as one Parquet folder per length, for batches of equal shape."""
    (pieces.withColumn("bucket", F.col("length")).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(path))
