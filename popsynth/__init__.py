"""popsynth: weighted survey tabulation and synthetic households on Spark.

The library has two halves, both plain DataFrame transformations:

* **fit** - census-style housing and person microdata plus an occupational
  wage sheet become small weighted distribution tables, one set per
  vintage (state and survey year), all vintages in one job;
* **generate** - those tables drive keyed, reproducible draws that build
  synthetic households with members, demographics, occupations, incomes,
  expenses and deductions.

Sub-packages:

``functions``  column expressions: bins, code books, keyed random draws
``sources``    landing raw inputs, wage sheets, catalog, sinks
``operators``  reusable table operators: weighted shares, medians, lookups,
               conditional sampling
``plans``      the fitted tables and the generation stages
``streaming``  request validation and generation on Structured Streaming
"""

__version__ = "0.1.0"
