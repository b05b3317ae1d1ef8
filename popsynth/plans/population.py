"""End-to-end household generation: requests in, households and persons out.

Adults and children are ``posexplode``s of household rows, and every
fitted-table lookup is a size-checked broadcast join.  Only the drawn households
are shuffled, before they have members.  From then on a household and its members
stay in one group, so what members have in common is found without a shuffle.
Large counts are split into chunks before exploding, so no single task expands
an unbounded request.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popsynth.plans import children as child_stages
from popsynth.plans import households as adult_stages
from popsynth.plans.distributions import Distributions
from popsynth.plans.expenses import build_expenses
from popsynth.plans.income import build_income
from popsynth.plans.summary import person_records
from popsynth.session import materialize, materialize_grouped

CHUNK = 10_000

#: Households in a group that is stored together and worked on by one task.
GROUP = 50_000


@dataclass
class Population:
    households: DataFrame
    persons: DataFrame
    rejects: DataFrame
    stages: dict[str, DataFrame] = field(default_factory=dict)


def _total(requests: DataFrame) -> int:
    return requests.agg(F.sum("count")).first()[0] or 0


def _chunked(requests: DataFrame, total: int) -> DataFrame:
    """Split each request into chunks of at most CHUNK household positions.

    Chunk ``k`` covers positions ``[k * CHUNK, min(count, (k + 1) * CHUNK))``.
    The rows are few and small, but each grows into thousands of households.
    So they are dealt to as many tasks as there are full chunks of households,
    a number that adaptive execution leaves as it is.
    """
    n_chunks = F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(CHUNK)).cast("int"))
    r = requests.select("*", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_chunk"))
    r = r.withColumns({
        "_pos_lo": F.col("_chunk") * F.lit(CHUNK),
        "_pos_hi": F.least(F.col("count"), (F.col("_chunk") + 1) * F.lit(CHUNK)) - 1,
    })
    return r.repartition(1 + total // CHUNK, "request_id", "_chunk")


def draw(requests: DataFrame, dists: Distributions, total: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Households drawn for servable requests, and the requests that draw none.

    ``total`` is the number of households asked for, if it is known already.
    """
    return adult_stages.draw_households(
        _chunked(requests, _total(requests) if total is None else total), dists)


class Generation:
    """Generates households for servable requests, one phase after the other.

    ``requests`` has request_id, state_code, year, bls_year, count,
    complexity, pattern and seed (see ``requests.servable_requests``).  A phase
    starts only when a table that it makes is asked for.  With ``cut_lineage``
    (the default) the household and member tables are written to the shared
    folder between phases: each phase then runs as a short plan that reads only
    the columns it needs, and a lost executor only repeats the current phase.
    """

    def __init__(self, requests: DataFrame, dists: Distributions, cut_lineage: bool = True):
        self.requests, self.dists = requests, dists
        self.cut_lineage = cut_lineage
        self.stages: dict[str, DataFrame] = {}
        self.households = self.persons = self.rejects = None
        self._phases = self._run()

    def _cut(self, df: DataFrame) -> DataFrame:
        return materialize(df, "population") if self.cut_lineage else df

    def _cut_grouped(self, df: DataFrame) -> DataFrame:
        """Store rows in groups of whole households."""
        return materialize_grouped(df, "population", "household_id", self.groups) if self.cut_lineage else df

    def _run(self) -> Iterator[None]:
        dists, stages = self.dists, self.stages
        total = _total(self.requests)
        self.groups = max(self.requests.sparkSession.sparkContext.defaultParallelism, 1 + total // GROUP)
        hh, self.rejects = draw(self.requests, dists, total)
        stages["households"] = hh
        yield
        hh, adults = adult_stages.build_adults(
            hh, dists, stages, lambda df: self._cut(df).repartition(self.groups, "household_id"))
        yield
        adults = self._cut_grouped(adults)
        hh, children = child_stages.build_children(hh, adults, dists, stages, self._cut_grouped)
        members = stages["members"] = adults.unionByName(children)
        yield
        members = build_income(members, dists, stages)
        yield
        members = self._cut_grouped(members)
        households, members = build_expenses(hh, members, dists, stages)
        yield
        self.households = self._cut_grouped(households.withColumnRenamed("state_code", "state"))
        self.persons = person_records(members)

    def stage(self, name: str) -> DataFrame:
        """The table of one stage; later phases don't start."""
        while name not in self.stages:
            if next(self._phases, self) is self:
                raise KeyError(name)
        return self.stages[name]

    def finished(self) -> Population:
        """The households and persons after all phases."""
        self.dists.prepare()
        for _ in self._phases:
            pass
        return Population(self.households, self.persons, self.rejects, self.stages)


def generate(requests: DataFrame, dists: Distributions, cut_lineage: bool = True) -> Population:
    """Run every phase for the given servable requests (see ``Generation``)."""
    return Generation(requests, dists, cut_lineage).finished()


def vintage_requests(dists: Distributions, count_by_vintage: DataFrame | None = None,
                     count: int | None = None, seed: int = 0, complexity: str | None = None,
                     pattern: str | None = None) -> DataFrame:
    """One request per vintage with household patterns: ``count`` households,
    or the per-vintage ``n`` of ``count_by_vintage`` (state_code, year, n)."""
    present = dists.present("household_patterns")
    if count_by_vintage is not None:
        r = present.join(count_by_vintage, ["state_code", "year"], "inner").withColumnRenamed(
            "n", "count")
    else:
        r = present.withColumn("count", F.lit(int(count or 1)))
    return r.select(
        F.xxhash64(F.lit("vintage"), "state_code", "year").alias("request_id"),
        "state_code", "year", F.col("year").alias("bls_year"),
        F.col("count").cast("int").alias("count"),
        F.lit(complexity).cast("string").alias("complexity"), F.lit(pattern).cast("string").alias("pattern"),
        F.lit(seed).cast("long").alias("seed"))
