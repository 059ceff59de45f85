"""Time-of-day and weather buckets that the marts group by."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of start hours for each daypart; all other hours are overnight.
DAYPART_HOURS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 22)}
DAYPARTS = (*DAYPART_HOURS, "overnight")

# Exclusive upper bounds of the temperature (deg C) and precipitation (mm) buckets.
COLD_BELOW_C = 5
MILD_BELOW_C = 18
LIGHT_BELOW_MM = 2.5


def daypart(time_col: str) -> Column:
    """Return the daypart that a timestamp falls in."""
    cases = (
        F.when(F.hour(time_col).between(*hours), name)
        for name, hours in DAYPART_HOURS.items()
    )
    return F.coalesce(*cases, F.lit("overnight"))


def temp_bucket(temp_c: str) -> Column:
    """Bucket a temperature as cold, mild or warm. Nulls fall through to warm."""
    temp = F.col(temp_c)
    return (
        F.when(temp < COLD_BELOW_C, "cold")
        .when(temp < MILD_BELOW_C, "mild")
        .otherwise("warm")
    )


def precip_bucket(precip_mm: str) -> Column:
    """Bucket precipitation as none, light or heavy. Nulls fall through to heavy."""
    precip = F.col(precip_mm)
    return (
        F.when(precip == 0, "none")
        .when(precip < LIGHT_BELOW_MM, "light")
        .otherwise("heavy")
    )
