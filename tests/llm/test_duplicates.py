"""SimHash groups and MinHash fingerprints against brute force."""

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from popsynth.llm import components, minhash, simhash
from popsynth.llm.components import connected_components
from popsynth.session import materialize


def plain_simhash(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (300, 299)]
    found = connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long"))
    want = {(a, b) for a, b in groups_of(links).items() if a != b}
    assert {tuple(r) for r in found.collect()} == want


def test_groups_are_those_of_all_pairs(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(120)]
        for _ in range(draw.randint(1, 9)):
            own = list(base)
            for _ in range(draw.randint(0, 3)):
                own[draw.randrange(len(own))] = "Changed"
            texts.append(" ".join(own))
    rows = list(enumerate(texts + ["", None, "Short text"]))
    bits = {i: plain_simhash(t or "") for i, t in rows}
    linked = [(a, b) for a, b in combinations(bits, 2) if (bits[a] ^ bits[b]).bit_count() <= 4]
    want = groups_of(linked + [(i, i) for i in bits])
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in got} == bits
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_crowded_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE", 3)  # so that small data takes the way of large groups
    draw, bits = random.Random(4), set()
    for _ in range(6):
        centre = draw.getrandbits(63)
        for _ in range(40):
            own = centre
            for _ in range(draw.randint(0, 6)):
                own ^= 1 << draw.randrange(63)
            bits.add(own)
    found = simhash._groups(spark.createDataFrame([(b,) for b in bits], "bits long"), 4).collect()
    want = groups_of([(a, b) for a, b in combinations(bits, 2) if (a ^ b).bit_count() <= 4] + [(b, b) for b in bits])
    assert len(found) == len(bits)
    assert len({(r["root"], want[r["bits"]]) for r in found}) == len(set(want.values())) == len({r["root"] for r in found})


def test_no_table_of_texts_goes_through_the_driver(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(simhash, "materialize", noted)
    monkeypatch.setattr(components, "materialize", noted)
    docs = spark.range(60).selectExpr("id doc_id", "concat('made up text of number ', id div 3) text")
    plans.append(simhash.keep_one_per_group(docs)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 5 and not [p for p in plans if "Broadcast" in p]


def test_one_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    assert ids == [0, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13]  # no text: 0 to 2; one word: 3 and 4
    assert kept.where("doc_id is null").count() == 2
    assert simhash.keep_one_per_group(no_docs).isEmpty()


def shingles(text, n=5):
    words = text.encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def test_likeness_follows_the_share_of_common_shingles(spark):
    draw, rows = random.Random(1), []
    for i in range(150):
        a = [str(draw.randrange(10_000)) for _ in range(draw.choice([20, 60, 400]))]
        cut = draw.randrange(len(a))
        b = a[:cut] + [str(draw.randrange(10_000)) for _ in a[cut:]]
        rows.append((i, " ".join(a), " ".join(b)))
    docs = minhash.with_fingerprint(spark.createDataFrame(rows, "id long, a string, b string"), "a", "fa")
    got = dict(minhash.with_fingerprint(docs, "b", "fb").select("id", minhash.likeness("fa", "fb")).collect())
    errors = [got[i] - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for i, a, b in rows]
    assert abs(sum(errors)) / len(errors) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.08


def test_fingerprints_of_odd_texts(odd_docs, no_docs):
    rows = minhash.with_fingerprint(odd_docs, "text", "print").select(
        "text", "print", minhash.likeness("print", "print").alias("same")).collect()
    assert all(len(r["print"]) == 128 and r["same"] == 1 for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault((r["text"] or "").strip(), set()).add(r["print"])
    assert all(len(x) == 1 for x in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)
    assert minhash.with_fingerprint(no_docs, "text", "print").where(F.col("print").isNull()).isEmpty()


def test_fingerprints_keep_all_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "w", "old", 7)], "row int, text string, words string, print string, least int")
    found = minhash.with_fingerprint(docs, "text", "print")
    assert sorted(found.columns) == sorted(docs.columns)
    assert found.drop("print").first().asDict() == {"row": 1, "text": "a b", "words": "w", "least": 7}
    assert len(found.first()["print"]) == 128
