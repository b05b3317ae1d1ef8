"""Encoding, decoding and packing against the tokenizers' own libraries."""

import os
import random
from struct import unpack

import pytest
import sentencepiece
from tokenizers import Tokenizer

from popsynth.llm import packing, pieces


def ids_of(packed):
    return list(unpack(f"<{len(packed) // 4}I", packed))


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def words(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_encoder_gives_the_librarys_ids_on_random_texts(model):
    encoder = pieces.PieceEncoder(model)
    draw = random.Random(5)
    vocabulary = list(encoder.text.values())
    for k in range(6000):
        letters = vocabulary if k % 2 else "ab the  \n\taeiou▁.é漢😀"
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 25)))
        assert ids_of(encoder.encode(text)) == encoder.library.encode(text, add_bos=True, add_eos=True), text


def test_encoder_backtracks_over_long_unbroken_texts(model):
    encoder = pieces.PieceEncoder(model)
    for text in ("a" * 20_000, "ab" * 10_000, " " * 500, "thththeeee" * 3_000):
        assert ids_of(encoder.encode(text)) == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_encode_texts_keeps_every_odd_row(odd_docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = sorted((str(r["doc_id"]), ids_of(r["token_ids"]), r["decoded"])
                 for r in pieces.encode_texts(odd_docs, model).collect())
    want = sorted((str(r["doc_id"]), ids, library.decode(ids)) for r in odd_docs.collect()
                  for ids in [library.encode(r["text"] or "", add_bos=True, add_eos=True)])
    assert got == want


def test_packing_cuts_the_librarys_ids_into_powers_of_two(odd_docs, words):
    library = Tokenizer.from_file(words)
    found = {}
    rows = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]),
                                  words, end_id=2, longest=64).collect()
    for r in sorted(rows, key=lambda r: r["start"]):
        own = found.setdefault(r["doc_id"], [])
        assert r["start"] == len(own) and r["offset"] == 0
        assert r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0
        assert len(r["token_ids"]) == 4 * r["length"]
        own += ids_of(r["token_ids"])
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] is not None}
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}
    assert all(r["doc_tokens"] == len(found[r["doc_id"]]) for r in rows)


def test_length_buckets_hold_pieces_of_one_length(spark, odd_docs, words, scratch_dir):
    packed = packing.pack_documents(odd_docs, words, end_id=2)
    packing.write_length_buckets(packed, f"{scratch_dir}/buckets")
    whole = sorted(map(str, packed.collect()))
    assert sorted(map(str, packing.read_length_buckets(spark, f"{scratch_dir}/buckets").collect())) == whole
    ones = packing.read_length_buckets(spark, f"{scratch_dir}/buckets", length=1)
    assert ones.count() == packed.where("length = 1").count() and ones.where("length != 1").isEmpty()
    packing.write_length_buckets(packed.limit(0), f"{scratch_dir}/none")
    assert packing.read_length_buckets(spark, f"{scratch_dir}/none").isEmpty()


def test_empty_tables_give_empty_results(no_docs, model, words):
    assert pieces.encode_texts(no_docs, model).isEmpty()
    assert packing.pack_documents(no_docs, words, end_id=2).isEmpty()


def test_longest_sequence_must_be_a_power_of_two(no_docs, words):
    with pytest.raises(ValueError):
        packing.pack_documents(no_docs, words, end_id=2, longest=100)
