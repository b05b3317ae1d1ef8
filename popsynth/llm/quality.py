"""Quality rules whose cutoffs come with a guarantee against false rejection.

Every text is measured: words, symbols, repeated lines and repeated passages.
A few base rules reject what is hardly text.  The other rules have cutoffs,
and labelled rows decide how strict they may be, in each stratum (such as a
language) by itself.

A *setting* is one cutoff for each rule.  For each setting, the good labelled
texts that it rejects are counted, and the exact binomial (Clopper-Pearson)
bound says how large its rate of false rejection can be.  The confidence is
divided by the number of strata and settings (Bonferroni), so all bounds hold
at once and any certified setting may be chosen.  Of these, the one that
rejects most bad labelled texts wins.  A stratum with too few good labels to
certify anything keeps all that passes the base rules.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsynth.llm.text import WORD_SPACE, map_texts
from popsynth.session import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule: a rate of the measures, and its cutoffs from loose to strict.
#: A text is rejected if the rate is over the cutoff; None switches the rule off.
RULES = {
    "symbols per character": (("n_symbols", "word_chars"), (None, 0.3, 0.2, 0.1, 0.05)),
    "repeated lines": (("n_dup_lines", "n_lines"), (None, 0.5, 0.3)),
    "characters per word": (("word_chars", "n_words"), (None, 20, 12)),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in windows that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + n] |= twice
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of MEASURES for one whole text."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(WORD_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WORD_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def measured(docs: DataFrame, keep: list[str] | tuple = (), text_column: str = "text") -> DataFrame:
    """``row`` (the kept columns) and the MEASURES of each text; null counts as empty."""
    def run(texts: list[str]) -> list[pa.Array]:
        return [pa.array(x, pa.int64()) for x in zip(*map(measure, texts))]

    return map_texts(docs, text_column, run, ", ".join(f"{m} bigint" for m in MEASURES), keep)


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def chance_of_at_most(rejected: int, total: int, rate: float) -> float:
    """The chance of no more than ``rejected`` rejections among ``total``, for ``rejected <= rate * total``.

    Below the mean, each term of the sum is smaller than the one above it.  So
    the sum runs downwards and ends where terms no longer change it: after some
    multiple of the standard deviation, not after all ``rejected`` terms.
    """
    term = exp(lgamma(total + 1) - lgamma(rejected + 1) - lgamma(total - rejected + 1)
               + rejected * log(rate) + (total - rejected) * log1p(-rate))
    chance, k = term, rejected
    while k and term > 1e-17 * chance:
        term *= k * (1 - rate) / ((total - k + 1) * rate)
        chance += term
        k -= 1
    return chance


def upper_bound(rejected: int, total: int, risk: float) -> float:
    """The exact upper limit of a rate: at it, so few rejections have chance ``risk``."""
    if rejected >= total:
        return 1.0
    low, high = rejected / total, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if chance_of_at_most(rejected, total, middle) > risk else (low, middle)
    return high


def _exceeded(rule: str) -> Column:
    """How many of a rule's cutoffs a text is over."""
    (part, whole), cutoffs = RULES[rule]
    rate = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return sum((rate > c).cast("int") for c in cutoffs[1:])


def choose_cutoffs(labelled: DataFrame, stratum: str, limit: float = 0.02,
                   risk: float = 0.05) -> dict[str, dict[str, float | None]]:
    """For each stratum, the certified cutoff of each rule.

    ``labelled`` has the MEASURES, ``stratum`` and ``quality`` (1: good, 0:
    bad; others are ignored).  With chance 1 - ``risk``, in no stratum does the
    chosen setting reject more than ``limit`` of the good texts that pass the
    base rules.  Only counts per stratum and step come to the driver.
    """
    steps = [f"over_{i}" for i in range(len(RULES))]
    counts = (labelled.where(~base_failed()).where(F.col("quality").isin(0, 1))
              .groupBy(F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "quality",
                       *(_exceeded(r).alias(s) for r, s in zip(RULES, steps))).count().collect())
    shape = tuple(len(cutoffs) for _, cutoffs in RULES.values())
    tables: dict[str, np.ndarray] = {}
    for row in counts:
        table = tables.setdefault(row["stratum"], np.zeros((2, *shape), np.int64))
        table[(row["quality"], *(row[s] for s in steps))] += row["count"]
    each = risk / max(1, len(tables) * int(np.prod(shape)))
    chosen = {}
    for name, table in tables.items():
        best = (0, tuple(0 for _ in shape))
        for setting in product(*map(range, shape)):
            # A text over the s-th cutoff is over the stricter ones after it too; step 0 is off.
            passed = tuple(slice(0, n - s) for n, s in zip(shape, setting))
            bad, good = (int(table[q].sum() - table[q][passed].sum()) for q in (0, 1))
            total = int(table[1].sum())
            # The upper bound is within the limit just if so few rejections are that unlikely at the limit.
            if (bad > best[0] and total and good <= limit * total
                    and chance_of_at_most(good, total, limit) <= each):
                best = (bad, setting)
        chosen[name] = {r: RULES[r][1][s] for r, s in zip(RULES, best[1])}
    return chosen


def rejected_by(cutoffs: dict[str, dict[str, float | None]], stratum: Column) -> Column:
    """Whether a measured text is over a cutoff of its stratum."""
    name = F.coalesce(stratum.cast("string"), F.lit(""))
    verdict = F.lit(False)
    for value, rules in cutoffs.items():
        over = [F.col(RULES[r][0][0]) / F.greatest(F.col(RULES[r][0][1]), F.lit(1)) > c
                for r, c in rules.items() if c is not None]
        if over:
            verdict = F.when(name == value, reduce(Column.__or__, over)).otherwise(verdict)
    return verdict


def _fitted(docs: DataFrame, labels: DataFrame, stratum: str, limit: float, id_column: str,
            text_column: str) -> tuple[DataFrame, dict[str, dict[str, float | None]]]:
    """The measures of all texts, and the cutoffs that the labelled ones certify.

    An id that has several labels counts as bad if one of them is.
    """
    plain = docs.select(docs[id_column].alias("id"), docs[stratum].alias("stratum"),
                        docs[text_column].alias("text"))
    found = materialize(measured(plain, ["id", "stratum"]), "measures")
    label = (labels.where(labels[id_column].isNotNull() & labels["quality"].isNotNull())
             .groupBy(labels[id_column].alias("label_id")).agg(F.min("quality").alias("quality")))
    labelled = found.join(label, F.col("row.id") == F.col("label_id"))
    return found, choose_cutoffs(labelled, "row.stratum", limit)


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every text and decide whether it is kept.

    ``labels`` has the id column and ``quality``.  Returns one row per input
    row: the id column, the MEASURES, ``base_failed`` and ``kept``.  A null
    text has no words, so it fails.  A null stratum is a stratum of its own.
    Without labels, only the base rules reject.  Null and repeated ids stay as
    they are; an empty table gives an empty result.
    """
    found, cutoffs = _fitted(docs, labels, stratum, limit, id_column, text_column)
    return found.select(F.col("row.id").alias(id_column), *MEASURES, base_failed().alias("base_failed"),
                        (~base_failed() & ~rejected_by(cutoffs, F.col("row.stratum"))).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.02,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns as they are.

    The cutoffs need the measures of labelled texts only.  The texts are then
    measured as they pass, so no text is shuffled.
    """
    _, cutoffs = _fitted(docs, labels, stratum, limit, id_column, text_column)
    return (measured(docs, text_column=text_column)
            .where(~base_failed() & ~rejected_by(cutoffs, F.col("row")[stratum])).select("row.*"))
