"""Language identification in two steps: the family first, then the language.

A text's profile is how often its short byte sequences (two and three bytes)
occur, hashed into a fixed number of buckets.  Linear support vector machines
decide between families, one for each pair of them.  Within the winning
family, again one machine for each pair separates the related languages.  The
machines are fitted on a sample of labelled rows of bounded size; every text
is then profiled whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.llm.text import map_texts

UNKNOWN = "und"
BUCKETS = 2048

#: Families of common languages, by ISO 639-1 code.  Another code is a family
#: of its own.
FAMILIES = {
    "germanic": "en de nl af sv no nb nn da is",
    "romance": "es fr it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi bn mr ur pa ne",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Bytes that are no part of words (digits, punctuation, white space, controls) count as spaces.
_PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def profile(text: str) -> np.ndarray:
    """The unit-length profile of one whole text."""
    codes = _PLAIN[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    counts = np.zeros(BUCKETS)
    for at in range(0, len(codes), 1 << 20):  # neighbours overlap, so no sequence is missed
        part = codes[at:at + (1 << 20) + 2]
        two = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + part[2:] * np.uint32(0x27D4EB2F)
        for keys in (two[:1 << 20], three):
            counts += np.bincount(keys >> np.uint32(21), minlength=BUCKETS)
    counts[(32 * (0x9E3779B1 + 0x85EBCA77) % (1 << 32)) >> 21] = 0  # two spaces say nothing
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-12)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by dual coordinate descent.

    ``y`` is 1 or -1.  Returns the weights; the last one is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    size = (x * x).sum(1) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(x)):
            step = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - step / size[i], 0.0)
            if new != alpha[i]:
                moved = max(moved, abs(new - alpha[i]))
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


class OneVersusOne:
    """Votes of one machine for each pair of classes."""

    def __init__(self, x: np.ndarray, classes: list[Hashable]):
        self.names = sorted(set(classes))
        own = np.array([self.names.index(c) for c in classes])
        self.pairs = list(combinations(range(len(self.names)), 2))
        fitted = []
        for a, b in self.pairs:
            rows = (own == a) | (own == b)
            fitted.append(fit_machine(x[rows], np.where(own[rows] == a, 1.0, -1.0)))
        self.weights = np.array(fitted)

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes (margins break ties), and its weakest duel as a chance."""
        if not self.pairs:
            return self.names[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        chance = np.full((len(self.names),) * 2, 1.0)
        for (a, b), m in zip(self.pairs, margins):
            chance[a, b] = 1 / (1 + np.exp(-4 * m))
            chance[b, a] = 1 - chance[a, b]
        best = max(range(len(self.names)), key=lambda k: ((chance[k] > 0.5).sum(), chance[k].sum()))
        return self.names[best], float(chance[best].min())


class LanguageModel:
    """Predicts a text's family, then its language within the family."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        families = [FAMILY_OF.get(x, x) for x in languages]
        self.family = OneVersusOne(profiles, families)
        self.within = {}
        for name in self.family.names:
            rows = [i for i, f in enumerate(families) if f == name]
            self.within[name] = OneVersusOne(profiles[rows], [languages[i] for i in rows])

    def predict(self, text: str) -> tuple[str, float]:
        """The language and a score from 0 to 1; a text without a letter is unknown."""
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = profile(text)
        family, sure = self.family.predict(x)
        language, surer = self.within[family].predict(x)
        return language, sure * surer


def fit_languages(docs: DataFrame, learn_from: Column, per_language: int = 800,
                  id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language, or on all if there are fewer.

    Texts are chosen by a hash of their id, among rows where ``learn_from`` holds and the
    language is known.  Only their profiles come to the driver.  Returns None
    if there is no such row.
    """
    known = docs.where(learn_from & docs[language_column].isNotNull()).select(
        docs[language_column].cast("string").alias("language"),
        F.pmod(F.xxhash64(docs[id_column]), F.lit(1_000_003)).alias("place"),
        F.coalesce(docs[text_column], F.lit("")).alias("text"))
    counts: Counter[str] = Counter(dict(known.groupBy("language").count().collect()))
    if not counts:
        return None
    share = F.lit(0.0)
    for name, rows in counts.items():
        share = F.when(F.col("language") == name, min(1.0, per_language / rows)).otherwise(share)
    chosen = known.where(F.col("place") / 1_000_003 < share)

    def run(texts: list[str]) -> list[pa.Array]:
        return [pa.array([profile(t).astype("<f4").tobytes() for t in texts], pa.binary())]

    rows = map_texts(chosen, "text", run, "profile binary", ["language"]).select("row.*", "profile").collect()
    rows.sort()
    return LanguageModel(np.array([np.frombuffer(r["profile"], "<f4") for r in rows], float),
                         [r["language"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text",
                       keep: list[str] | tuple = ()) -> DataFrame:
    """``row`` (the kept columns), ``language`` and ``score`` (0 to 1) of every text.

    The text alone decides.  A null text, and one without a letter, is ``und``
    with score 0; so is every text if there is no model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list[pa.Array]:
        fitted = sent.value
        found = [fitted.predict(t) if fitted else (UNKNOWN, 0.0) for t in texts]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return map_texts(docs, text_column, run, "language string, score double", keep)


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: float = 0.3,
                    text_column: str = "text") -> DataFrame:
    """The rows whose language is found with a score of ``least`` or more, columns as they are.

    Without a model no language can be told, so only texts without a letter are dropped.
    """
    if model is None:
        return docs.where(docs[text_column].rlike(r"\p{L}"))
    found = identify_languages(docs, model, text_column)
    return found.where((F.col("language") != UNKNOWN) & (F.col("score") >= least)).select("row.*")
