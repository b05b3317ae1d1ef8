"""The distribution set: fitted tables plus optional priors, for all vintages.

Tables are fitted on first use.  The landed inputs are written once, a housing
unit and its persons in one group, so that each table reads only the columns it
needs and finds what a unit's persons have in common without a shuffle.  Each fitted table is persisted:
they are small (one row per vintage and label), and every generation stage
reads several of them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsynth.codebook import FITTED_TABLES, OPTIONAL_INPUTS
from popsynth.plans import fit
from popsynth.schemas import UNIT_KEY
from popsynth.session import materialize_grouped
from popsynth.sources.catalog import DERIVED_TABLES, Snapshot
from popsynth.sources.landing import landed_housing, landed_persons, read_housing, read_persons

# Driver threads that fit tables at once.
FIT_THREADS = 6

# Partitions of a fitted table.  The tables are small and every stage reads
# several, so more would only add tasks.
PARTITIONS = 8

# Housing rows in a group of the landed survey that is stored together.
GROUP = 100_000

# How each table's vintage columns are named.
SURVEY_KEYS = {"state_code": "state_code", "year": "year"}


class Distributions:
    """Name -> DataFrame for every fitted table and optional prior.

    ``tables`` may hold DataFrames or zero-argument callables that build them;
    a missing or None entry means the table is absent for every vintage.
    ``housing`` holds the landed units that the tables were fitted from, if known.
    """

    def __init__(self, tables: dict[str, DataFrame | Callable[[], DataFrame] | None],
                 housing: DataFrame | None = None):
        self._src = dict(tables)
        self.housing = housing
        self._done: dict[str, DataFrame | None] = {}

    def get(self, name: str) -> DataFrame | None:
        if name not in self._done:
            src = self._src.get(name)
            df = src() if callable(src) else src
            if df is not None:
                df = df.repartition(PARTITIONS, "state_code").persist()
            self._done[name] = df
        return self._done[name]

    def prepare(self) -> None:
        """Fit all tables now, from a few driver threads.

        The fits are small and independent: one's planning overlaps another's tasks.
        """
        with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
            list(pool.map(lambda df: df is None or df.count(), map(self.get, self._src)))

    def names(self) -> list[str]:
        return [n for n in self._src if self._src[n] is not None]

    def vintage_keys(self, name: str) -> dict[str, str]:
        """Generation column -> table column for the table's vintage key."""
        if name in DERIVED_TABLES:
            return {"state_code": "state_code", "year": "pums_year", "bls_year": "bls_year"}
        if name == "bls_occupation_wages":
            return {"state_code": "state_code", "bls_year": "year"}
        return dict(SURVEY_KEYS)

    def present(self, name: str) -> DataFrame | None:
        """Distinct vintage keys (in generation names) where the table has rows."""
        df = self.get(name)
        if df is None:
            return None
        keys = self.vintage_keys(name)
        return df.select(*[F.col(t).alias(g) for g, t in keys.items()]).distinct()


def fitted_tables(housing: DataFrame, persons: DataFrame,
                  wage_sheet: DataFrame | None) -> dict[str, Callable[[], DataFrame]]:
    """Builders for the 22 fitted tables over landed inputs."""
    h, p = housing, persons
    builders: dict[str, Callable[[], DataFrame]] = {
        "household_patterns": lambda: fit.household_patterns(h, p),
        "employment_by_age": lambda: fit.employment_by_age(p),
        "children_by_parent_age": lambda: fit.children_by_parent_age(h, p),
        "child_age_distributions": lambda: fit.child_age_distributions(p),
        "social_security": lambda: fit.social_security(p),
        "retirement_income": lambda: fit.retirement_income(p),
        "interest_and_dividend_income": lambda: fit.interest_and_dividend_income(p),
        "property_taxes": lambda: fit.property_taxes(h),
        "mortgage_interest": lambda: fit.mortgage_interest(h),
        "homeownership_rates": lambda: fit.homeownership_rates(h),
        "education_by_age": lambda: fit.education_by_age(p),
        "disability_by_age": lambda: fit.disability_by_age(p),
        "other_income_by_employment_status": lambda: fit.other_income_by_employment_status(p),
        "public_assistance_income": lambda: fit.public_assistance_income(p),
        "adult_child_ages": lambda: fit.adult_child_ages(p),
        "stepchild_patterns": lambda: fit.stepchild_patterns(h, p),
        "multigenerational_patterns": lambda: fit.multigenerational_patterns(h, p),
        "unmarried_partner_patterns": lambda: fit.unmarried_partner_patterns(h, p),
        "education_occupation_probabilities": lambda: fit.education_occupation_probabilities(p),
        "age_income_adjustments": lambda: fit.age_income_adjustments(p),
        "occupation_self_employment_probability":
            lambda: fit.occupation_self_employment_probability(p),
    }
    if wage_sheet is not None:
        builders["bls_occupation_wages"] = lambda: fit.bls_occupation_wages(wage_sheet)
    assert set(builders) <= set(FITTED_TABLES)
    return builders


def from_inputs(housing: DataFrame, persons: DataFrame, wage_sheet: DataFrame | None,
                optional: dict[str, DataFrame | None] | None = None) -> Distributions:
    """A distribution set fitted lazily from landed inputs."""
    tables: dict = fitted_tables(housing, persons, wage_sheet)
    for name in OPTIONAL_INPUTS:
        tables[name] = (optional or {}).get(name)
    return Distributions(tables, housing)


def from_folder(spark: SparkSession, data_dir: str) -> Distributions:
    """A distribution set fitted from the input tables in ``data_dir``."""
    from popsynth import jobs
    optional = {n: jobs.optional_input(spark, data_dir, n) for n in OPTIONAL_INPUTS}
    optional = {n: (df.dropDuplicates() if df is not None else None)
                for n, df in optional.items()}
    # No table needs the time of receipt.
    units = read_housing(spark, jobs.table_path(data_dir, "housing_units")).drop("received_at")
    people = read_persons(spark, jobs.table_path(data_dir, "person_records")).drop("received_at")
    groups = max(spark.sparkContext.defaultParallelism, 1 + units.count() // GROUP)
    return from_inputs(
        materialize_grouped(landed_housing(units, groups=groups), "housing", UNIT_KEY, groups),
        materialize_grouped(landed_persons(people, groups=groups), "persons", UNIT_KEY, groups),
        jobs.wage_sheet(spark, data_dir), optional)


def from_snapshot(snapshot: Snapshot) -> Distributions:
    """The distribution set of a published catalog; the snapshot has to stay open."""
    return Distributions(snapshot.tables())
