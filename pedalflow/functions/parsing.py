"""Parsers for raw strings that return null for malformed values.

Spark's casts alone are too permissive ("2022" as a timestamp, "1.0d" or "NaN" as a number), so a regex defines
the valid formats. Matching it costs more than the cast, so each parser first tries a fast path for the common
format: it appends a value-preserving suffix that makes the cast fail on any other format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)? *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_time(column: str) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by `HH:mm[:ss[.fraction]]`, as a TIMESTAMP_NTZ."""
    return F.expr(f"""
        coalesce(
            CASE WHEN octet_length({column}) = 19 AND {column} >= '0001' AND instr({column}, '-') = 5
                 THEN try_cast({column} || '.0' AS TIMESTAMP_NTZ) END,
            CASE WHEN {column} RLIKE r'{TIME_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END)
    """)


def parse_number(column: str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    cast_expr = f"try_cast({column} AS DOUBLE)"
    return F.expr(f"""
        coalesce(
            CASE WHEN octet_length({column}) < 32 AND {column} >= '+'
                 THEN try_cast({column} || 'e0' AS DOUBLE) END,
            CASE WHEN {column} RLIKE r'{NUMBER_PATTERN}' AND abs({cast_expr}) < double('Infinity')
                 THEN {cast_expr} END)
    """)
