"""The n-gram trie and the text scores against direct computation."""

from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from popsynth.llm import scoring
from popsynth.llm.ngram_trie import EliasFano, NgramTrie, memory_mapped


def test_elias_fano_finds_and_returns_every_value():
    draw = np.random.default_rng(0)
    for size, universe in ((1, 1), (3, 3), (700, 701), (900, 10**6), (900, 10**12)):
        values = np.unique(draw.integers(0, universe, size))
        coded = EliasFano.build(values, universe)
        assert (coded.get(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, draw.integers(0, universe, 500)])
        assert ((coded.find(asked) >= 0) == np.isin(asked, values)).all()
    assert (EliasFano.build(np.array([], int), 9).find(np.array([1, 2])) == -1).all()


def counted(texts, words):
    """Direct counts of words, pairs and triples; the last word is the start mark."""
    singles, pairs, triples = (Counter() for _ in range(3))
    for text in texts:
        own = [words - 1, *text]
        singles.update(own)
        pairs.update(zip(own, own[1:]))
        triples.update(zip(own, own[1:], own[2:]))
    return singles, pairs, triples


def smoothed(single, singles, pairs, triples, before, word, strength):
    """The chance of a word after a text's words so far, straight from the counts."""
    one, two = before[-1], tuple(before[-2:])
    chance = (pairs[one, word] + strength * single[word]) / (singles[one] + strength)
    if len(two) == 2:
        chance = (triples[*two, word] + strength * chance) / (pairs[two] + strength)
    return chance


def test_trie_gives_the_smoothed_chances_which_add_up_to_one():
    draw, words = np.random.default_rng(3), 9
    texts = [[*draw.choice(range(1, 7), size=12, p=[.4, .2, .2, .1, .05, .05]).tolist(), 7] for _ in range(30)]
    singles, pairs, triples = counted(texts, words)
    held = np.array([singles[i] for i in range(words)])
    single = (held + .1) / (held + .1).sum()
    pair = sorted(pairs)
    triple = sorted((pair.index((a, b)) * words + c, n) for (a, b, c), n in triples.items())
    trie = NgramTrie.build(single, held, (np.array([a * words + b for a, b in pair]), np.array([pairs[k] for k in pair])),
                           tuple(np.array(x) for x in zip(*triple)), 2.0)
    trie = NgramTrie(memory_mapped(trie.parts))
    for before in ([], [1], [5], [1, 2], [6, 6], [3, 1], [0, 4]):
        asked = np.array([x for word in range(words) for x in (*before, word)])
        begins = np.arange(words) * (len(before) + 1)
        chances = 10 ** trie.log_chances(asked, begins)[len(before)::len(before) + 1]
        want = [smoothed(single, singles, pairs, triples, [words - 1, *before], w, 2.0) for w in range(words)]
        assert np.allclose(chances, want, rtol=1e-3)
        assert abs(chances.sum() - 1) < 1e-3


def test_scores_of_odd_rows_match_direct_counts(spark, odd_docs, no_docs):
    learn = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    got = scoring.score_texts(odd_docs, learn).collect()
    tokens = [(r["doc_id"], [*(r["text"] or "").encode().lower().split(), b" "]) for r in odd_docs.collect()]
    counts = Counter(w for i, words in tokens if i is not None and i % 2 == 0 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(i), len(words), sum(counts[w] > 0 for w in words), round(sum(
        log10((counts[w] + .1) / (total + .1 * (distinct + 1))) for w in words), 5)) for i, words in tokens)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in got) == want
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)
    assert scoring.score_texts(no_docs, F.lit(True)).isEmpty()
    assert all(r["n_known"] == 0 for r in scoring.score_texts(odd_docs, F.lit(False)).collect())


def test_scores_match_direct_counts_for_any_number_of_parts_and_blocks(spark, monkeypatch):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.4, 40) % 50) for _ in range(60)]
    texts += ["w1 w2 w3"] * 20 + ["w1 w1 w1 w1", ""]
    learned = [t.encode().split() + [b" "] for i, t in enumerate(texts) if i % 3]
    singles, pairs, triples = counted(learned, 1)  # 0, as no word is a number here, marks the start
    total, distinct = sum(len(t) for t in learned), len(singles) - 1
    single = {w: (singles[w] + .1) / (total + .1 * (distinct + 1)) for t in texts for w in [*t.encode().split(), b" "]}

    def score(text):
        own = [0, *text.encode().split(), b" "]
        return sum(log10(smoothed(single, singles, pairs, triples, own[:i], own[i], scoring.STRENGTH))
                   for i in range(1, len(own)))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for size in (10**6, 200):
        monkeypatch.setattr(scoring, "PART_SIZE", size)
        got = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
        assert all(isclose(got[i], score(t), rel_tol=1e-3) for i, t in enumerate(texts)), size


def test_the_model_predicts_unseen_texts_better_than_single_words(spark):
    draw = np.random.default_rng(8)
    follows = {w: draw.choice(60, 3) for w in range(60)}
    rows = []
    for i in range(400):
        words, at = [], int(draw.integers(60))
        for _ in range(60):
            at = int(draw.choice(follows[at]))
            words.append(f"w{at}")
        rows.append((i, " ".join(words)))
    got = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0)
    base, score = got.where("doc_id % 10 = 0").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.7 * base and not isclose(score, base)
