"""Token files give back exactly the ids that the tokenizer makes, in order of document id."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from popsynth.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_files_give_back_the_ids_of_every_document(odd_docs, spark, scratch_dir, tokenizer_path):
    token_files.write_token_files(odd_docs.repartition(5), f"{scratch_dir}/tokens", tokenizer_path, end_id=2, block=1000)
    found = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = False

    def ids(text):
        return np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()

    assert [r.id is not None for r in found] == sorted(r.id is not None for r in found)
    numbered = [r.id for r in found if r.id is not None]
    assert numbered == sorted(numbered)
    assert sorted((r.id or -1, bytes(r.token_ids)) for r in found) == sorted(
        (-1 if r.doc_id is None else r.doc_id or -1, ids(r.text)) for r in odd_docs.collect())
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.token_ids) // 4)
        at += r.n_tokens

    whole = b"".join(bytes(r.token_ids) for r in found)
    for start, count in [(0, 1), (999, 2), (1500, 2500), (at - 3, 10), (at, 5)]:
        assert token_files.read_span(spark, f"{scratch_dir}/tokens", start, count) == whole[4 * start:4 * (start + count)]


def test_no_documents_give_files_without_blocks(no_docs, spark, scratch_dir, tokenizer_path):
    token_files.write_token_files(no_docs, f"{scratch_dir}/tokens", tokenizer_path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/tokens").count() == 0
    assert token_files.read_span(spark, f"{scratch_dir}/tokens", 0, 5) == b""


def test_high_planes_of_small_ids_take_almost_no_space():
    compressor = token_files.zstandard.ZstdCompressor()
    ids = np.random.default_rng(0).integers(0, 40_000, 50_000).astype("<u4").tobytes()
    planes = token_files.to_planes(ids, compressor)
    assert token_files.from_planes(planes) == ids
    assert len(planes[2]) + len(planes[3]) < 100
