"""Column-expression helpers: rounding, text-to-number and time parsing,
calendar tags and statistical tail probabilities.

All helpers return ``Column`` expressions that run inside Spark's generated
code; none of them is a Python UDF.
"""

from gridlens.functions.numeric import (
    parse_number,
    round_half_away,
    round_half_even,
    safe_divide,
)
from gridlens.functions.timeparse import parse_hour_ending
from gridlens.functions.calendar import days_in_month, month_start, season_of
from gridlens.functions.labels import (
    FUEL_TYPES,
    generation_fuel_type,
    normalise_zone,
    outage_fuel_type,
    file_name,
    file_name_year,
    workbook_of,
)
from gridlens.functions.stats import (
    normal_two_sided_p,
    student_t_two_sided_p,
    pearson_from_moments,
    correlation_p_value,
)

__all__ = [
    "parse_number",
    "round_half_away",
    "round_half_even",
    "safe_divide",
    "parse_hour_ending",
    "days_in_month",
    "month_start",
    "season_of",
    "FUEL_TYPES",
    "generation_fuel_type",
    "normalise_zone",
    "outage_fuel_type",
    "file_name",
    "file_name_year",
    "workbook_of",
    "normal_two_sided_p",
    "student_t_two_sided_p",
    "pearson_from_moments",
    "correlation_p_value",
]
