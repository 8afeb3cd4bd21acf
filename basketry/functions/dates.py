"""Date parsing for texts typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(col: Column | str) -> Column:
    """The DATE of a text that is a real calendar day written yyyy-MM-dd, else NULL.

    The shape test rejects unpadded fields, blanks and times; ``try_to_date``
    rejects impossible days such as 2023-02-30.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def mixed_birth_date(col: Column | str) -> Column:
    """Read a birth-date text in one of five formats, day first when ambiguous.

    Texts of exactly ten characters whose fields are digits:

    * ``yyyy-MM-dd`` and ``yyyy/MM/dd`` read year first;
    * ``dd-MM-yyyy`` reads day first;
    * ``aa/bb/yyyy`` reads day aa and month bb, except month aa and day bb
      when aa is at most 12 and bb above 12.

    Anything else, and a result that is not a real day, gives NULL.
    Surrounding blanks are not trimmed.
    """
    c = F.col(col) if isinstance(col, str) else col
    a = F.substring(c, 1, 2).cast("int")
    b = F.substring(c, 4, 2).cast("int")
    year_first_dash = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    year_first_slash = c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    day_first_dash = c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    slashed = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    return (
        F.when(year_first_dash, F.try_to_date(c, "yyyy-MM-dd"))
        .when(year_first_slash, F.try_to_date(c, "yyyy/MM/dd"))
        .when(day_first_dash, F.try_to_date(c, "dd-MM-yyyy"))
        .when(slashed & (a <= 12) & (b > 12), F.try_to_date(c, "MM/dd/yyyy"))
        .when(slashed, F.try_to_date(c, "dd/MM/yyyy"))
    )
