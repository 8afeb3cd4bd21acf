"""Money and ratio rounding.

Reports round half up.  Doubles carry binary noise (11.175 is stored as
11.17499999...), so a value is first fixed to nine decimals and then rounded
half up as a DECIMAL; ties therefore round up whatever order a distributed
sum added its terms in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a DECIMAL(10,2) column holds.
DECIMAL_10_2_MAX = 99_999_999.99


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round a numeric column half up (away from zero) to ``places`` decimals, as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,9)"), places).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def fits_decimal_10_2(col: Column) -> Column:
    """True when a DOUBLE rounded half up to cents fits DECIMAL(10,2)."""
    return F.abs(round_half_up(col, 2)) <= F.lit(DECIMAL_10_2_MAX)
