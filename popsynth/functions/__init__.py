"""Column expressions used across the library (all JVM-side built-ins)."""

from popsynth.functions.bins import bucketize, bracket_ordinal
from popsynth.functions.recode import (education_level, employment_label,
                                       sex_label, soc_major)
from popsynth.functions.stats import round2, share_pct
from popsynth.functions.draws import (keyed_uniform, uniform_int, uniform_range,
                                      exponential, normal)

__all__ = [
    "bucketize", "bracket_ordinal", "education_level", "employment_label",
    "sex_label", "soc_major", "round2", "share_pct", "keyed_uniform",
    "uniform_int", "uniform_range", "exponential", "normal",
]
