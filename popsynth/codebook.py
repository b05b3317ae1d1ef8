"""Code books, bin edges, labels, pattern metadata and money schedules.

Everything here is data.  The values are part of what the fitted tables and
generated households mean, so they are stated plainly and in natural order.
"""

from __future__ import annotations

INF = float("inf")

# Official names of the 50 states and DC, by postal code (alphabetical by code).
STATE_NAMES = {
    "AK": "Alaska", "AL": "Alabama", "AR": "Arkansas", "AZ": "Arizona",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut",
    "DC": "District of Columbia", "DE": "Delaware", "FL": "Florida",
    "GA": "Georgia", "HI": "Hawaii", "IA": "Iowa", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "MA": "Massachusetts", "MD": "Maryland", "ME": "Maine",
    "MI": "Michigan", "MN": "Minnesota", "MO": "Missouri", "MS": "Mississippi",
    "MT": "Montana", "NC": "North Carolina", "ND": "North Dakota",
    "NE": "Nebraska", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NV": "Nevada", "NY": "New York", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania",
    "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VA": "Virginia",
    "VT": "Vermont", "WA": "Washington", "WI": "Wisconsin",
    "WV": "West Virginia", "WY": "Wyoming",
}
STATE_CODES = sorted(STATE_NAMES)

# Person roles (RELSHIPP) as the project reads the survey's code book.
ROLE_HOUSEHOLDER = 20
ROLE_SPOUSE = 21
ROLE_OWN_CHILD = (22, 23)
ROLE_STEPCHILD = 24
ROLE_SIBLING = 25
ROLE_PARENT = 26
ROLE_GRANDCHILD = 27
ROLE_OTHER_RELATIVE = 30
ROLE_PARTNER = 33
ROLE_ROOMMATE = 34
ROLE_FOSTER_CHILD = 36
COUNTED_ROLES = (20, 21, 22, 23, 24, 25, 26, 27, 30, 33, 34, 36)

# Employment status recode of ESR.
ESR_LABELS = {1: "employed", 2: "employed", 3: "unemployed",
              4: "armed_forces", 5: "armed_forces", 6: "not_in_labor_force"}
SEX_LABELS = {1: "male", 2: "female"}

# Education recode of SCHL: (upper SCHL value inclusive, label), in order.
SCHL_LEVELS = [(15, "no_hs_diploma"), (17, "hs_graduate"), (19, "some_college"),
               (20, "associates"), (21, "bachelors"), (22, "masters"),
               (24, "professional_doctorate")]

# Bins: (edges, labels); bins are right-closed (lo, hi], values outside -> null.
BINS = {
    "employment_age": ([17, 24, 34, 44, 54, 64, 120],
                       ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"]),
    "children_parent_age": ([17, 24, 29, 34, 39, 44, 49, 120],
                            ["18-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50+"]),
    "child_parent_age": ([17, 29, 34, 39, 44, 49, 120],
                         ["18-29", "30-34", "35-39", "40-44", "45-49", "50+"]),
    "child_age": ([-1, 2, 5, 10, 13, 17],
                  ["0-2", "3-5", "6-10", "11-13", "14-17"]),
    "social_security_age": ([61, 64, 69, 74, 120],
                            ["62-64", "65-69", "70-74", "75+"]),
    "retirement_age": ([54, 61, 64, 69, 74, 120],
                       ["55-61", "62-64", "65-69", "70-74", "75+"]),
    "interest_amount": ([0, 500, 2000, 5000, 10000, 20000, INF],
                        ["$1-500", "$500-2K", "$2K-5K", "$5K-10K", "$10K-20K", "$20K+"]),
    "housing_income": ([0, 25000, 50000, 75000, 100000, 150000, 200000, INF],
                       ["<$25K", "$25-50K", "$50-75K", "$75-100K", "$100-150K",
                        "$150-200K", "$200K+"]),
    "tenure_age": ([0, 25, 35, 45, 55, 65, 100],
                   ["<25", "25-34", "35-44", "45-54", "55-64", "65+"]),
    "tenure_income": ([-INF, 25000, 50000, 75000, 100000, 150000, INF],
                      ["<$25K", "$25-50K", "$50-75K", "$75-100K", "$100-150K", "$150K+"]),
    "education_age": ([18, 25, 30, 35, 40, 45, 50, 55, 60, 65, 75, 100],
                      ["18-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50-54",
                       "55-59", "60-64", "65-74", "75+"]),
    "disability_age": ([0, 18, 25, 35, 45, 55, 65, 75, 100],
                       ["<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75+"]),
    "other_income_amount": ([0, 2500, 5000, 10000, 15000, 20000, 30000, 50000, INF],
                            ["<$2.5K", "$2.5-5K", "$5-10K", "$10-15K", "$15-20K",
                             "$20-30K", "$30-50K", "$50K+"]),
    "assistance_amount": ([0, 1000, 2000, 3000, 5000, 10000, 15000, INF],
                          ["<$1K", "$1-2K", "$2-3K", "$3-5K", "$5-10K", "$10-15K", "$15K+"]),
    "adult_child_age": ([18, 21, 24, 29, 34, 100],
                        ["18-20", "21-23", "24-28", "29-33", "34+"]),
}

# Household patterns: complexity, expected adults, expected children range,
# householder age bounds.  Unknown patterns use "other".
PATTERNS = {
    "married_couple_no_children": ("simple", 2, (0, 0), (18, 85)),
    "married_couple_with_children": ("simple", 2, (1, 5), (22, 55)),
    "single_parent": ("simple", 1, (1, 4), (20, 65)),
    "single_adult": ("simple", 1, (0, 0), (18, 85)),
    "blended_family": ("complex", 2, (2, 5), (22, 55)),
    "multigenerational": ("complex", 2, (0, 3), (30, 75)),
    "unmarried_partners": ("complex", 2, (0, 3), (18, 85)),
    "other": ("medium", 1, (0, 3), (18, 85)),
}
COMPLEXITIES = ("simple", "medium", "complex")
MULTIGEN_SUBPATTERNS = ("four_generations", "grandparent_with_grandchildren",
                        "adult_with_parent")

# State income tax schedule: (upper bound, marginal rate); None = no bound.
# The joint schedule has the same rates with every bound doubled.
STATE_TAX_SINGLE = [(2400, 0.014), (4800, 0.032), (9600, 0.055), (14400, 0.064),
                    (19200, 0.068), (24000, 0.072), (36000, 0.076), (48000, 0.079),
                    (150000, 0.0825), (175000, 0.09), (200000, 0.10), (None, 0.11)]
JOINT_TAX_PATTERNS = ("married_couple_no_children", "married_couple_with_children")

# Chance of self-employment by SOC major group; other groups get the default.
SELF_EMPLOYMENT_BY_GROUP = {
    "11": 0.15, "13": 0.10, "15": 0.12, "17": 0.08, "19": 0.05, "21": 0.08,
    "23": 0.25, "25": 0.05, "27": 0.30, "29": 0.15, "31": 0.05, "33": 0.02,
    "35": 0.08, "37": 0.15, "39": 0.20, "41": 0.10, "43": 0.03, "45": 0.25,
    "47": 0.25, "49": 0.15, "51": 0.05, "53": 0.12,
}
SELF_EMPLOYMENT_DEFAULT = 0.10

# Major groups more likely to carry retirement income.
RETIREMENT_GROUPS = ("11", "13", "15", "17", "23", "29")

# Jobs open to employed teenagers: (SOC code, title).
TEEN_OCCUPATIONS = [
    ("35-3023", "Fast Food and Counter Workers"),
    ("41-2011", "Cashiers"),
    ("35-3031", "Waiters and Waitresses"),
    ("41-2031", "Retail Salespersons"),
    ("37-2011", "Janitors and Cleaners"),
    ("53-7065", "Stockers and Order Fillers"),
]

# Education labels mapped to the occupation table's labels; others -> hs_graduate.
EDUCATION_TO_OCCUPATION_LEVEL = {
    "less_than_hs": "no_hs_diploma", "no_hs_diploma": "no_hs_diploma",
    "high_school": "hs_graduate", "hs_graduate": "hs_graduate",
    "some_college": "some_college", "associates": "associates",
    "bachelors": "bachelors", "masters": "masters",
    "professional": "professional_doctorate",
    "professional_doctorate": "professional_doctorate",
    "doctorate": "professional_doctorate",
}

# The 15 numeric measures of the wage sheet.
WAGE_MEASURES = ["TOT_EMP", "EMP_PRSE", "H_MEAN", "A_MEAN", "MEAN_PRSE",
                 "H_PCT10", "H_PCT25", "H_MEDIAN", "H_PCT75", "H_PCT90",
                 "A_PCT10", "A_PCT25", "A_MEDIAN", "A_PCT75", "A_PCT90"]

# Fitted tables a vintage needs, and the optional inputs the generator reads.
SURVEY_TABLES = [
    "household_patterns", "employment_by_age", "children_by_parent_age",
    "child_age_distributions", "social_security", "retirement_income",
    "interest_and_dividend_income", "property_taxes", "mortgage_interest",
    "homeownership_rates", "education_by_age", "disability_by_age",
    "other_income_by_employment_status", "public_assistance_income",
    "adult_child_ages", "stepchild_patterns", "multigenerational_patterns",
    "unmarried_partner_patterns",
]
WAGE_TABLES = ["bls_occupation_wages"]
DERIVED_TABLES = ["education_occupation_probabilities", "age_income_adjustments",
                  "occupation_self_employment_probability"]
FITTED_TABLES = SURVEY_TABLES + WAGE_TABLES + DERIVED_TABLES
REQUIRED_TABLES = ["household_patterns", "employment_by_age", "education_by_age",
                   "disability_by_age", "children_by_parent_age",
                   "child_age_distributions"]
OPTIONAL_INPUTS = ["race_distribution", "race_by_age", "hispanic_origin_by_age",
                   "spousal_age_gaps", "couple_sex_patterns"]

# Request limits.
REQUEST_YEARS = (2018, 2025)
MAX_HOUSEHOLDS_PER_REQUEST = 100


# Census regions as the project groups states, and its named batches of states.
REGIONS = {
    "Pacific": "AK CA HI OR WA",
    "Mountain": "AZ CO ID MT NV NM UT WY",
    "Midwest": "IA KS MN MO ND NE SD IL IN MI OH WI",
    "Northeast": "CT MA ME NH RI VT NJ NY PA",
    "South": "AR LA OK TX AL KY MS TN DC DE FL GA MD NC SC VA WV",
}
STATE_BATCHES = {
    "small": "HI",
    "medium": "HI CA TX NY FL",
    "large": "CA TX FL NY PA IL OH GA NC MI",
    "full": " ".join(REGIONS.values()),
}
