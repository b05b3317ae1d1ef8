"""Operators checked against brute force on small rows built here: weighted
picks, sampling frequencies, imputation inside bracket labels, first-match
bracket lookups and copy-text round trips."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from popsynth.operators.lookup import (age_label_bounds, dollar_label_bounds, first_holding,
                                       literal_brackets)
from popsynth.operators.sampling import (draw_table, impute_age, impute_amount, weighted_sample,
                                         with_pick)
from popsynth.functions.draws import keyed_uniform
from popsynth.sources.copy_text import NULL_MARK, write_copy_text


def test_picks_follow_the_weights(spark):
    rng = random.Random(5)
    weights = {k: [rng.choice([0.5, 1.0, 3.0, 40.0, 1000.0]) for _ in range(n)] for k, n in enumerate([1, 2, 3, 7, 60])}
    dist = spark.createDataFrame([(k, f"v{i}", w) for k, own in weights.items() for i, w in enumerate(own)],
                                 "k long, v string, w double")
    tables = draw_table(dist, ["k"], ["v"], "w")
    n = 20_000  # evenly spaced points cover each outcome as often as its weight asks for
    drawn = with_pick(tables.join(spark.range(n)), "draws", (F.col("id") + 0.5) / n, {"v": "v"}).groupBy("k", "v").count()
    found = {(r.k, r.v): r["count"] / n for r in drawn.collect()}
    for k, own in weights.items():
        for i, w in enumerate(own):
            assert abs(found.get((k, f"v{i}"), 0) - w / sum(own)) < 2 * len(own) / n


def test_cells_share_out_every_weight_exactly(spark):
    rng = random.Random(6)
    weights = {n: [rng.random() ** 6 + 1e-9 for _ in range(n)] for n in range(1, 40)} | {40: [2.0] * 40}
    dist = spark.createDataFrame([(n, i, w) for n, own in weights.items() for i, w in enumerate(own)], "k int, v int, w double")
    for k, cells in draw_table(dist, ["k"], ["v"], "w").collect():
        given = [0.0] * len(weights[k])
        for cell in cells:
            given[cell["own"]["v"]] += cell["keep"]
            given[cell["other"]["v"]] += 1 - cell["keep"]
        assert len(cells) == k
        assert given == pytest.approx([w * k / sum(weights[k]) for w in weights[k]], abs=1e-9)


def test_only_positive_weights_are_drawn(spark):
    dist = spark.createDataFrame(
        [("a", "x", 2), ("a", "y", 0), ("a", "z", None), ("a", "w", 3), ("b", "x", -1)],
        "k string, v string, w long")
    out = {r["k"]: {v["v"] for cell in r["draws"] for v in (cell["own"], cell["other"])}
           for r in draw_table(dist, ["k"], ["v"], "w").collect()}
    assert out == {"a": {"w", "x"}}
    nothing = spark.createDataFrame([(0.3, None)], "u double, c array<struct<keep: double, own: struct<v: string>, other: struct<v: string>>>")
    assert with_pick(nothing, "c", F.col("u"), {"v": "v"}).first().asDict() == {"u": 0.3, "v": None}


def test_whole_years_above_an_open_bracket_have_the_mean_asked_for(spark):
    n = 40_000
    ages = spark.range(n).select(impute_age(F.lit("65+"), keyed_uniform("a", "id"), keyed_uniform("b", "id"), 10.0).alias("age"))
    mean, least = ages.agg(F.avg("age") - 65, F.min("age")).first()
    assert abs(mean - 10) < 4 * (110 / n) ** 0.5 and least == 65


def test_weighted_sample_frequencies_follow_weights(spark):
    dist = spark.createDataFrame([("a", 1), ("b", 3), ("c", 6), ("d", 0)], "v string, w long")
    n = 20000
    freq = {r["v"]: r["count"] / n
            for r in weighted_sample(dist, n, "w", seed=11).groupBy("v").count().collect()}
    assert "d" not in freq
    for v, p in [("a", 0.1), ("b", 0.3), ("c", 0.6)]:
        assert abs(freq[v] - p) < 0.02, (v, freq)


def test_weighted_sample_keeps_first_draws_when_n_grows(spark):
    dist = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "v string, w long")
    small = {r["draw"]: r["v"] for r in weighted_sample(dist, 50, "w", seed=3).collect()}
    large = {r["draw"]: r["v"] for r in weighted_sample(dist, 500, "w", seed=3).collect()}
    assert all(large[i] == v for i, v in small.items())


def test_weighted_sample_rejects_table_without_weight(spark):
    dist = spark.createDataFrame([("a", 0)], "v string, w long")
    with pytest.raises(ValueError):
        weighted_sample(dist, 5, "w")


def test_imputed_amounts_fall_inside_their_labels(spark):
    labels = ["<$5,000", "$5,000-$10,000", "$25-50K", "$100K+", "$1-500", "junk", None]
    rows = [(lab, i) for lab in labels for i in range(200)]
    df = spark.createDataFrame(rows, "label string, i long")
    kind, lo, hi = dollar_label_bounds(F.col("label"))
    out = df.select("label", kind.alias("kind"), lo.alias("lo"), hi.alias("hi"),
                    impute_amount(F.col("label"), keyed_uniform("t", "label", "i")).alias("x"))
    for r in out.collect():
        if r["label"] in ("junk", None):
            assert r["x"] is None
        elif r["kind"] == "lt":
            assert 0 <= r["x"] < r["hi"]
        elif r["kind"] == "plus":
            assert r["x"] >= r["lo"]
        else:
            assert r["lo"] <= r["x"] <= max(r["lo"], r["hi"] - 1)
    bounds = {r["label"]: (r["lo"], r["hi"]) for r in out.select("label", "lo", "hi").collect()}
    assert bounds["$25-50K"] == (25.0, 50000.0)


def test_imputed_ages_fall_inside_their_labels(spark):
    labels = ["18-24", "65+", "<5", "40", "bad"]
    rows = [(lab, i) for lab in labels for i in range(200)]
    df = spark.createDataFrame(rows, "label string, i long")
    lo, hi = age_label_bounds(F.col("label"))
    u, u2 = keyed_uniform("a", "label", "i"), keyed_uniform("b", "label", "i")
    out = df.select("label", lo.alias("lo"), hi.alias("hi"),
                    impute_age(F.col("label"), u, u2).alias("age"),
                    impute_age(F.col("label"), u, u2, bad_label_range=(30, 39)).alias("age2"))
    for r in out.collect():
        if r["label"] == "bad":
            assert r["age"] is None and 30 <= r["age2"] <= 39
        elif r["label"] == "65+":
            assert r["age"] >= 65
        elif r["label"] == "<5":
            assert 0 <= r["age"] <= 4
        else:
            assert r["lo"] <= r["age"] <= r["hi"]


def test_first_holding_takes_first_match_in_order(spark):
    # overlapping labels: the earlier one wins, as the fitted tables are read
    arr = literal_brackets(["$0-$25,000", "$10,000-$50,000", "$50,000+"], "dollar")
    df = spark.createDataFrame([(x,) for x in [-5.0, 0.0, 12000.0, 30000.0, 50000.0, 9e9]],
                               "x double")
    got = {r["x"]: r["b"] for r in df.select(
        "x", first_holding(arr, F.col("x")).alias("b")).collect()}
    assert got == {-5.0: None, 0.0: "$0-$25,000", 12000.0: "$0-$25,000",
                   30000.0: "$10,000-$50,000", 50000.0: "$50,000+", 9e9: "$50,000+"}
    last = df.select(first_holding(arr, F.col("x"), fallback_last=True).alias("b")).collect()
    assert last[0]["b"] == "$50,000+"


def _unescape(field):
    if field == NULL_MARK:
        return None
    out, i = [], 0
    while i < len(field):
        ch = field[i]
        if ch == "\\" and i + 1 < len(field):
            out.append({"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}[field[i + 1]])
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def test_copy_text_round_trip(spark, scratch_dir):
    rows = [(1, "plain", 2.5, True), (2, "tab\there", None, False),
            (3, "line\nbreak\\slash", 0.0, None), (4, None, -1.25, True)]
    df = spark.createDataFrame(rows, "id int, name string, share double, flag boolean")
    path = os.path.join(scratch_dir, "copy")
    write_copy_text(df, "sample_table", path)
    lines = [r["value"] for r in spark.read.text(f"{path}/data").collect()]
    parsed = sorted(tuple(_unescape(f) for f in ln.split("\t")) for ln in lines)
    want = sorted((str(i), n, None if s is None else str(s),
                   None if b is None else ("t" if b else "f")) for i, n, s, b in rows)
    assert parsed == want
    ddl = "\n".join(r["value"] for r in spark.read.text(f"{path}/schema").collect())
    assert 'CREATE TABLE "sample_table"' in ddl and '"share" DOUBLE PRECISION' in ddl
