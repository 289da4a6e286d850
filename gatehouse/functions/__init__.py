"""Column functions and table-valued helpers built from Spark expressions."""

from gatehouse.functions.dates import (
    age_in_years,
    business_day_calendar,
    date_dimension,
    expand_date_range,
    month_calendar,
    with_business_days,
)
from gatehouse.functions.hashing import row_hash
from gatehouse.functions.numeric import percent
from gatehouse.functions.text import split_to_rows

__all__ = [
    "age_in_years",
    "business_day_calendar",
    "date_dimension",
    "expand_date_range",
    "month_calendar",
    "with_business_days",
    "row_hash",
    "percent",
    "split_to_rows",
]
