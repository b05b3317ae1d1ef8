"""Language-model scores of whole texts, with counts of all n-grams of the corpus.

The model holds every word, pair and triple of words that occurs in learning,
so it grows with the corpus.  No machine ever holds all of it:

1. Texts become blocks of a few megabytes, in which words are numbers.
2. Each block lists its distinct n-grams once, with their counts.  Their hashes
   decide which part of the model they belong to.
3. Each part adds up the counts of all blocks and answers every block.
4. Each block gets its answers, builds the trie of the n-grams that its own
   texts can meet (see ``ngram_trie``) and scores them.

A frequent word or passage is one entry for each block, however often it
occurs, so no part gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from popsynth.llm.ngram_trie import NgramTrie, memory_mapped
from popsynth.llm.text import in_chunks
from popsynth.session import materialize

#: Marks before the first and after the last word of a text.  No word has a space in it.
START, END = b"  ", b" "
SMOOTH = 0.1
#: How many occurrences of a context its shorter form is worth.
STRENGTH = 4.0
#: N-grams in one part of the model, counted once for each block.
PART_SIZE = 3_000_000

U64 = np.uint64


class Grams(NamedTuple):
    """The distinct n-grams of a block, with how often each occurs in its texts to learn from.

    ``pairs`` are ``context * len(words) + word``.  The context of ``triples``
    is the place of a pair.  The last word is the start mark.
    """

    pairs: np.ndarray
    triples: np.ndarray
    held: np.ndarray  # of words, pairs and triples, one after another
    keys: np.ndarray  # their hashes; those of single words are odd


def _mixed(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    key = (one * U64(0x9E3779B97F4A7C15)) ^ (two + (one >> U64(29)))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        key = (key ^ (key >> U64(shift))) * U64(factor)
    return key ^ (key >> U64(31))


def _begins(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def list_grams(words: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, learned: np.ndarray) -> Grams:
    """The n-grams of a block of texts; ``words`` are hashes, ``tokens`` places in them."""
    n, begins, learn = len(words), _begins(sizes), np.repeat(learned, sizes)
    before = np.concatenate([[n - 1], tokens[:-1]])
    before[begins] = n - 1
    pairs, pair_at = np.unique(before * n + tokens, return_inverse=True)
    inner = np.ones(len(tokens), bool)
    inner[begins] = False
    inner = np.flatnonzero(inner)
    triples, triple_at = np.unique(pair_at[inner - 1] * n + tokens[inner], return_inverse=True)
    singles = np.bincount(tokens[learn], minlength=n)
    singles[n - 1] = learned.sum()
    held = np.concatenate([singles, np.bincount(pair_at[learn], minlength=len(pairs)),
                           np.bincount(triple_at[learn[inner]], minlength=len(triples))])
    pair_keys = _mixed(words[pairs // n], words[pairs % n])
    keys = np.concatenate([words | U64(1), pair_keys & ~U64(1),
                           _mixed(pair_keys[triples // n], words[triples % n]) & ~U64(1)])
    return Grams(pairs, triples, held, keys)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of integers: first all lowest bytes, then all next ones, compressed."""
    raw = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _from_planes(data: bytes, width: int) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    values = np.zeros((len(raw) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return values.view("<u8").ravel()


def _blocks(docs: DataFrame, learn_from: Column, id_column: str, text_column: str) -> DataFrame:
    """Texts as numbered words, a few megabytes in each row; a longer text has a row of its own."""
    rows = docs.select(F.struct(docs[id_column].alias("id"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
                       .alias("doc"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            number, tokens, sizes = {}, [], []
            for text in batch.column("text").to_pylist():
                own = text.encode().lower().split()
                own.append(END)
                tokens += [number.setdefault(word, len(number)) for word in own]
                sizes.append(len(own))
            words = np.fromiter(map(xxh64_intdigest, [*number, START]), U64, len(number) + 1)
            docs_ = batch.column("doc")
            learned = pc.struct_field(docs_, "learned").to_numpy(zero_copy_only=False).astype(bool)
            learned_tokens = int(np.array(sizes)[learned].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(docs_)], pa.int32()), docs_),
                 pa.array([_planes(np.array(sizes), 8)], pa.binary()), pa.array([words.tobytes()], pa.binary()),
                 pa.array([_planes(np.array(tokens), 4)], pa.binary()),
                 pa.array([len(tokens)]), pa.array([learned_tokens])],
                names=["docs", "sizes", "words", "tokens", "n_tokens", "n_learned"])

    made = rows.mapInArrow(run, f"docs array<{kind}>, sizes binary, words binary, tokens binary, "
                                "n_tokens bigint, n_learned bigint")
    return materialize(made.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _grams_of(row: dict) -> tuple[Grams, np.ndarray, np.ndarray]:
    """The n-grams, tokens and text sizes of a row of blocks."""
    tokens, sizes = _from_planes(row["tokens"], 4).astype(np.int64), _from_planes(row["sizes"], 8).astype(np.int64)
    learned = np.array([doc["learned"] for doc in row["docs"]], bool)
    return list_grams(np.frombuffer(row["words"], U64), tokens, sizes, learned), tokens, sizes


def _count_in_parts(blocks: DataFrame, parts: int) -> DataFrame:
    """(block, part, distinct, totals): for each block, the counts of its n-grams in the whole corpus.

    Within a part, 6 bytes of a hash tell n-grams apart.  ``totals`` are in the
    order of the hashes.  ``distinct`` is how many learned words the part has,
    told once.
    """
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                grams = _grams_of(batch.slice(i, 1).to_pylist()[0])[0]
                order = np.argsort(grams.keys)
                keys, held = grams.keys[order], grams.held[order]
                bounds = np.array([(part << 64) // parts for part in range(1, parts)], U64)
                ends = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                own = [(part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("block")[i].as_py()] * len(own), pa.int64()),
                     pa.array([part for part, _, _ in own], pa.int64()),
                     pa.array([_short(keys[a:b], part, parts) for part, a, b in own], pa.binary()),
                     pa.array([_planes(held[a:b], 8) for _, a, b in own], pa.binary())],
                    names=["block", "part", "keys", "held"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_from_planes(x, 6) for x in asked.column("keys").to_pylist()]
        held = np.concatenate([_from_planes(x, 8) for x in asked.column("held").to_pylist()])
        ends = np.cumsum([len(x) for x in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, held.astype(np.int64))
        words = int(((distinct & U64(1) == 1) & (total > 0)).sum())
        return pa.table({"block": asked.column("block"), "part": asked.column("part"),
                         "distinct": pa.array([words] + [0] * (len(keys) - 1), pa.int64()),
                         "totals": pa.array([_planes(x, 8) for x in np.split(total[at], ends[:-1])], pa.binary())})

    asked = blocks.select("block", "docs", "sizes", "words", "tokens").mapInArrow(
        ask, "block bigint, part bigint, keys binary, held binary")
    return materialize(asked.groupBy("part").applyInArrow(
        answer, "block bigint, part bigint, distinct bigint, totals binary"), "ngram-counts")


def _short(keys: np.ndarray, part: int, parts: int) -> bytes:
    """Sorted hashes as 6 bytes each: their place in the range of the part, and whether a word."""
    inside = keys - U64((part << 64) // parts)
    drop = U64(max(0, ((1 << 64) // parts).bit_length() - 47))
    return _planes(((inside >> drop) << U64(1)) | (keys & U64(1)), 6)


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every text with a model of the texts where ``learn_from`` holds.

    Returns one row per input row: the id column, ``n_tokens`` (words and the
    end mark), ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (smoothed single-word log10 probability) and ``score`` (the
    model's).  A null text is empty and has the end mark only.  Null and
    repeated ids stay as they are; an empty table gives an empty result; with
    nothing to learn from, every word is new.
    """
    blocks = _blocks(docs, learn_from, id_column, text_column)
    tokens, total = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    counts = _count_in_parts(blocks, max(1, -(-2 * tokens // PART_SIZE)))
    distinct = (counts.agg(F.sum("distinct")).first()[0] or 0) - (total > 0)  # without the start mark
    whole = total + SMOOTH * (distinct + 1)

    def score(rows: pa.Table) -> pa.Table:
        found = rows.sort_by("part").to_pylist()  # the block itself is part -1
        grams, tokens, sizes = _grams_of(found[0])
        totals = np.empty(len(grams.keys), np.int64)
        totals[np.argsort(grams.keys)] = np.concatenate([_from_planes(x["totals"], 8) for x in found[1:]])
        n = len(totals) - len(grams.pairs) - len(grams.triples)
        single, pair, triple = np.split(totals, [n, n + len(grams.pairs)])
        chance = (single + SMOOTH) / whole
        # Only what was learned is listed; the rest backs off.
        listed, place = pair > 0, np.cumsum(pair > 0) - 1
        deep = triple > 0
        above, last = grams.triples[deep] // n, grams.triples[deep] % n
        trie = NgramTrie.build(chance, single, (grams.pairs[listed], pair[listed]),
                               (place[above] * n + last, triple[deep]), STRENGTH)
        trie = NgramTrie(memory_mapped(trie.parts))
        begins = _begins(sizes)
        return pa.table({
            "id": pc.struct_field(rows.filter(pc.equal(rows["part"], -1))["docs"].combine_chunks().flatten(), "id"),
            "n_tokens": sizes, "n_known": np.add.reduceat(single[tokens] > 0, begins, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(chance)[tokens], begins),
            "score": np.add.reduceat(trie.log_chances(tokens, begins), begins)})

    texts = blocks.select("block", F.lit(-1).cast("bigint").alias("part"), "docs", "sizes", "words", "tokens")
    kind = docs.schema[id_column].dataType.simpleString()
    scored = texts.unionByName(counts.select("block", "part", "totals"), allowMissingColumns=True).groupBy(
        "block").applyInArrow(score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
