"""Column rules: small ``Column -> Column`` building blocks, all Spark built-ins.

Nothing here runs Python per row; every rule compiles into the generated code of
the stage that uses it.
"""

from strata.functions.dates import (completed_years, impossible_int_date, month_start,
                                    null_after, parse_int_date, whole_months, year_start)
from strata.functions.numeric import (div_trunc, repair_price, repair_sales, round_ratio,
                                      scaled_ratio)
from strata.functions.text import (decode, has_outer_spaces, join_names, normalize_country,
                                   strip_prefix, strip_separator, trim_spaces)

__all__ = [
    "completed_years", "impossible_int_date", "month_start", "null_after", "parse_int_date",
    "whole_months", "year_start", "div_trunc", "repair_price", "repair_sales", "round_ratio",
    "scaled_ratio", "decode", "has_outer_spaces", "join_names", "normalize_country",
    "strip_prefix", "strip_separator", "trim_spaces",
]
