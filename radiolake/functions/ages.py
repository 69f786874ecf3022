"""Column expressions for parsing, filtering and bucketing patient ages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.protocol import ADULT_AGE, IMPLAUSIBLE_AGE_THRESHOLD

# One to three ASCII digits and an optional unit, as in 058Y, 011M or 004D.
AGE_PATTERN = r"\A([0-9]{1,3})([YMD]?)\z"


def parse_age(text: ColumnOrName, sentinel: bool = False) -> Column:
    """Parse an age string such as ``058Y`` into whole years, or null if it is malformed.

    With ``sentinel``, ages in months or days are flagged instead of converted: the digits 99 are
    appended, so ``011M`` gives 1199, and an age of zero years becomes null.
    """
    number = F.regexp_extract(text, AGE_PATTERN, 1).try_cast("int")
    in_months, in_days = (as_column(text).endswith(unit) for unit in "MD")
    if sentinel:
        return F.when(in_months | in_days, number * 100 + 99).when(number > 0, number)
    units_per_year = F.when(in_months, 12).when(in_days, 365).otherwise(1)
    return F.floor(number / units_per_year).cast("int")


def in_range(
    value: ColumnOrName,
    lo: float | None = ADULT_AGE,
    hi: float | None = IMPLAUSIBLE_AGE_THRESHOLD,
    keep_null: bool = True,
) -> Column:
    """Check whether ``lo <= value < hi``; None means unbounded. The defaults select adults."""
    value = as_column(value)
    condition = value.isNotNull()
    if lo is not None:
        condition &= value >= lo
    if hi is not None:
        condition &= value < hi
    return condition | value.isNull() if keep_null else condition


def age_band(age: ColumnOrName, years: int = 10) -> Column:
    """Return the lower bound of the age band containing ``age``, as a string."""
    return (F.floor(as_column(age) / years) * years).cast("string")
