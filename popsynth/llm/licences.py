"""Licence scans of file trees, in DataFrame operations only.

1. Licence notices are compared with passages of their own length, wherever
   these stand in a file, by the cosine of sparse TF-IDF vectors.  So words
   around a notice do not matter.  How rare a term is comes from all files.
   The best notice above a threshold is the file's own licence.
2. A licence file (``LICENSE``, ``COPYING`` and the like) speaks for its
   directory.  A file without a licence of its own inherits that of its nearest
   ancestor directory that has one, found by joins on the paths.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.session import materialize

#: Wordings of headers and licence files that declare a licence, by SPDX identifier.
NOTICES = {
    "MIT": ["Released under the MIT License.", "MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "GNU General Public License Version 2, June 1991",
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License Version 3, 29 June 2007",
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.0": ["This work is licensed under the GNU Library General Public License, version 2.",
                 "GNU Library General Public License Version 2, June 1991",
                 "GNU Library General Public License as published by the Free Software Foundation; "
                 "either version 2 of the License"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999",
                 "GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007",
                 "GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007",
                 "GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software",
                     "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.",
                     "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
#: A licence whose text holds all of another's, and one clause more.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}
#: Words that turn a notice round, also with some of the usual words between.
DENIALS = ("not", "never", "nor")
BETWEEN = ("a", "available", "by", "covered", "distributed", "is", "licensed", "published", "released", "the", "this", "under", "work")
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"


def _notices() -> list[tuple[str, list[str]]]:
    """The licence and the terms of each notice, in order."""
    return [(name, re.findall(TERM, notice.lower())) for name, notices in NOTICES.items() for notice in notices]


def notice_terms() -> list[tuple[str, Counter]]:
    """The licence and the term counts of each notice."""
    return [(name, Counter(terms)) for name, terms in _notices()]


def _naming_terms(name: str, terms: list[str]) -> list[str]:
    """The terms of a notice that are in the licence's identifier, such as its version.

    However common they are, a passage without them declares another licence.
    """
    own = re.findall(TERM, name.lower())
    return sorted({*own, *(t.removesuffix(".0") for t in own)}.intersection(terms))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def term_weights(files: DataFrame, text_column: str = "text") -> tuple[DataFrame, dict[str, float]]:
    """The inverse document frequency of every term, over all files.

    Returns a table (``term``, ``weight``), and the weights of the notices'
    terms, which are all that comes to the driver.  There, the key "" holds the
    weight of a term that no file has.
    """
    total = files.count()
    held = materialize(files.select(F.explode(F.array_distinct(_terms(files[text_column]))).alias("term"))
                       .groupBy("term").count(), "terms")
    table = held.select("term", (F.log((1 + total) / (1 + F.col("count"))) + 1).alias("weight"))
    terms = sorted({t for _, words in _notices() for t in words})
    unseen = log(1 + total) + 1
    return table, dict.fromkeys([*terms, ""], unseen) | dict(table.where(F.col("term").isin(terms)).collect())


def _telling_terms(counts: Counter, weights: dict[str, float], threshold: float) -> set[str]:
    """Terms of which a passage must hold one to reach the threshold with a notice.

    Without its heaviest terms, a notice's vector is so short that its cosine
    with anything stays below the threshold.
    """
    out = set()
    parts = sorted(((n * weights[t]) ** 2, t) for t, n in counts.items())
    rest, whole = 0.0, sum(p for p, _ in parts)
    for part, term in parts:
        rest += part
        if rest >= threshold ** 2 * whole:
            out.add(term)
    return out


def _map(pairs: dict) -> Column:
    return F.create_map(*(x if isinstance(x, Column) else F.lit(x) for pair in pairs.items() for x in pair))


def _near_notices(text: Column, weights: dict[str, float], threshold: float) -> Column:
    """Passages that can reach the threshold, compared with their notices.

    Each has the notice's ``name``, the ``dot`` product with its unit vector,
    the squared length ``known`` of the passage's terms that notices have, and
    its ``others``.  A passage begins where the notice would if a telling term
    stood at its place there.
    """
    notices = _notices()
    places: dict[str, list[Column]] = {}
    for k, (_, terms) in enumerate(notices):
        telling = _telling_terms(Counter(terms), weights, threshold)
        for offset, term in enumerate(terms):
            if term in telling:
                places.setdefault(term, []).append(F.struct(F.lit(k).alias("notice"), F.lit(offset).alias("offset")))
    vectors = []
    for _, counts in notice_terms():
        own = {t: n * weights[t] for t, n in counts.items()}
        length = sqrt(sum(w * w for w in own.values()))
        vectors.append(_map({t: w / length for t, w in own.items()}))
    begins, vectors = _map({t: F.array(*found) for t, found in places.items()}), F.array(*vectors)
    names, sizes = (F.array(*map(F.lit, x)) for x in ([n for n, _ in notices], [len(t) for _, t in notices]))
    naming = F.array(*(F.array(*map(F.lit, _naming_terms(*x))).cast("array<string>") for x in notices))
    weight = _map({t: w for t, w in weights.items() if t})

    def denied(own: Column, start: Column) -> Column:
        """Whether the last word of note before a passage is a denial."""
        first = F.greatest(start - 6, F.lit(1))
        telling = F.filter(F.slice(own, first, start - first), lambda t: ~t.isin(*BETWEEN))
        return F.coalesce(F.try_element_at(telling, F.lit(-1)).isin(*DENIALS), F.lit(False))

    def passages(own: Column) -> Column:
        hits = F.filter(F.transform(own, lambda t, i: F.struct(t.alias("term"), i.alias("at"))),
                        lambda x: x["term"].isin(list(places)))
        starts = F.array_distinct(F.flatten(F.transform(hits, lambda x: F.transform(
            F.element_at(begins, x["term"]), lambda p: F.struct(
                p["notice"].alias("notice"), F.greatest(x["at"] - p["offset"] + 1, F.lit(1)).alias("start"))))))
        cut = F.array_distinct(F.transform(F.filter(starts, lambda s: ~denied(own, s["start"])), lambda s: F.struct(
            s["notice"].alias("notice"), F.slice(own, s["start"], F.get(sizes, s["notice"])).alias("terms"))))
        return F.filter(cut, lambda x: (F.size(F.array_except(F.get(naming, x["notice"]), x["terms"])) == 0)
                        & (~x["terms"].getItem(0).isin(*DENIALS)))

    def compared(passage: Column) -> Column:
        vector = F.get(vectors, passage["notice"])

        def total(value) -> Column:
            return F.aggregate(passage["terms"], F.lit(0.0), lambda so_far, t: so_far + value(t))

        def times(t: Column) -> Column:
            return F.size(F.filter(passage["terms"], lambda x: x == t))

        # A term that stands n times adds n equal parts to the squared length.
        return F.struct(
            F.get(names, passage["notice"]).alias("name"),
            total(lambda t: F.coalesce(F.try_element_at(weight, t) * F.try_element_at(vector, t), F.lit(0.0))).alias("dot"),
            total(lambda t: F.coalesce(times(t) * F.pow(F.try_element_at(weight, t), F.lit(2)), F.lit(0.0))).alias("known"),
            F.filter(passage["terms"], lambda t: F.try_element_at(weight, t).isNull()).alias("others"))

    # The terms are an array's only element, so they are found once per text.
    found = F.flatten(F.transform(F.array(_terms(text)), lambda own: F.transform(passages(own), compared)))
    # No weight is under 1, so this is the most that the cosine can be.
    near = F.filter(found, lambda x: x["dot"] >= threshold * F.sqrt(x["known"] + F.size(x["others"])))
    telling = rf"\b({'|'.join(re.escape(t) for t in sorted(places))})\b"
    return F.when(F.lower(text).rlike(telling), near)


def own_licences(files: DataFrame, weights: dict[str, float], threshold: float = 0.75, text_column: str = "text",
                 term_table: DataFrame | None = None) -> DataFrame:
    """Replace the text by ``own_licence`` and ``own_score`` (the cosine); null without a notice.

    ``term_table`` has the weights of terms outside the notices; one that it
    lacks counts as a term that no file has.
    """
    kept = [c for c in files.columns if c != text_column]
    found = materialize(files.select(F.struct(F.lit(0).alias("none"), *kept).alias("row"),
                                     F.monotonically_increasing_id().alias("place"),
                                     _near_notices(files[text_column], weights, threshold).alias("near")), "notices")
    if term_table is None:
        found = found.withColumn("rarity", F.lit(None).cast("map<string, double>"))
    else:
        others = found.select("place", F.explode(F.array_distinct(F.flatten("near.others"))).alias("term"))
        rarity = (others.join(term_table, "term").groupBy("place")
                  .agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("rarity")))
        found = found.join(rarity, "place", "left")

    def scored(x: Column) -> Column:
        more = F.aggregate(x["others"], F.lit(0.0), lambda total, t: total + F.size(F.filter(
            x["others"], lambda y: y == t)) * F.pow(F.coalesce(F.try_element_at(F.col("rarity"), t),
                                                               F.lit(weights[""])), F.lit(2)))
        return F.struct((x["dot"] / F.sqrt(x["known"] + more)).alias("score"), x["name"].alias("name"))

    # A licence that is part of another one found in the same file does not count.
    sure = F.filter(F.transform("near", scored), lambda x: x["score"] >= threshold)
    found = found.select("row", sure.alias("sure"))
    for whole, part in INCLUDES.items():
        both = F.exists("sure", lambda x: x["name"] == whole)
        found = found.withColumn("sure", F.when(both, F.filter("sure", lambda x: x["name"] != part)).otherwise(F.col("sure")))
    best = found.select("row", F.array_max("sure").alias("best"))
    return best.select(*(F.col("row")[c].alias(c) for c in kept), F.col("best.name").alias("own_licence"),
                       F.col("best.score").alias("own_score"))


def scan_licences(files: DataFrame, threshold: float = 0.75, id_column: str = "doc_id",
                  path_column: str = "path", text_column: str = "text") -> DataFrame:
    """The licence of every file: its own, or else the one of its nearest licensed directory.

    Returns one row per input row: the id and path columns, ``licence``,
    ``score`` (the cosine of the notice that decided) and ``licensed_by``: the
    directory it is inherited from, or null if it is the file's own.  Without
    any, all three are null.  A null text has no notice; a null path inherits
    nothing.  If a directory has several licence files, the best match counts,
    then the first name.  Repeated rows are kept.
    """
    table, weights = term_weights(files, text_column)
    plain = files.select(files[id_column].alias("id"), files[path_column].alias("path"),
                         files[text_column].alias("text"))
    scanned = materialize(own_licences(plain, weights, threshold, term_table=table).select(
        "id", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("directory"),
        F.regexp_extract("path", "[^/]*$", 0).alias("name"), "own_licence", "own_score"), "licences")

    licensed = (scanned.where(F.col("own_licence").isNotNull() & F.col("name").rlike(LICENCE_FILE))
                .groupBy(F.col("directory").alias("ancestor"))
                .agg(F.max(F.struct("own_score", F.col("own_licence").alias("licence"))).alias("given")))
    directories = scanned.where("directory is not null").select("directory").distinct()
    parts = F.split("directory", "/")
    ancestors = directories.select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("ancestor"))
    nearest = (ancestors.distinct().join(licensed, "ancestor").groupBy("directory")
               .agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "given")).alias("near")))
    nearest = materialize(nearest, "inherited")
    own = F.col("own_licence").isNotNull()
    return scanned.join(nearest, "directory", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.coalesce("own_licence", "near.given.licence").alias("licence"),
        F.coalesce("own_score", "near.given.own_score").alias("score"),
        F.when(~own, F.col("near.ancestor")).alias("licensed_by"))
