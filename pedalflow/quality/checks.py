"""Declarative data tests. All tests of a model share one scan, and all models share one shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pedalflow.functions.bands import DAYPARTS
from pedalflow.schemas import RIDER_TYPES
from pedalflow.sources.scratch import materialized
from pedalflow.sources.tables import small_table

CHECK_KEY = ("model", "column_name", "test")
# Maximum number of duplicate hashes (6 MB) to broadcast when looking up their original values.
BROADCAST_DIGESTS = 1 << 19


class Tables(Protocol):
    """Any object that looks up a DataFrame by name, such as `Models` or a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """A test of a single column. Create one with `unique`, `not_null` or `accepted_values`."""

    model: str
    column_name: str
    test: str
    accepted: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.test} of {self.model}.{self.column_name}"

    def suspects(self) -> Column:
        """Return a predicate matching rows that violate the check or, for uniqueness, could violate it."""
        value = F.col(self.column_name)
        if self.test == "accepted_values":
            return ~value.isin(*self.accepted)
        return value.isNull() if self.test == "not_null" else value.isNotNull()


@dataclass(frozen=True)
class Report:
    """`results` has one row per check with its failure count and status; `failed` lists the failed checks."""

    results: DataFrame
    failed: list[Check]

    @property
    def passed(self) -> bool:
        return not self.failed


def unique(model: str, column: str) -> Check:
    """Create a check that counts one failure per duplicated non-null value."""
    return Check(model, column, "unique")


def not_null(model: str, column: str) -> Check:
    """Create a check that counts one failure per row where the column is null."""
    return Check(model, column, "not_null")


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Create a check that counts one failure per distinct non-null value not in `values`."""
    return Check(model, column, "accepted_values", tuple(values))


# The tests that run after every build.
SUITE = (
    unique("stg_trips", "ride_id"),
    not_null("stg_trips", "ride_id"),
    not_null("stg_trips", "member_casual"),
    accepted_values("stg_trips", "member_casual", RIDER_TYPES),
    not_null("stg_trips", "trip_hour"),
    unique("stg_weather", "weather_hour"),
    not_null("stg_weather", "weather_hour"),
    unique("stg_holidays", "holiday_date"),
    not_null("stg_holidays", "holiday_date"),
    unique("int_trips_enriched", "ride_id"),
    not_null("int_trips_enriched", "ride_id"),
    not_null("fct_daily_demand", "rides"),
    accepted_values("fct_daily_demand", "member_casual", RIDER_TYPES),
    not_null("fct_daypart_demand", "rides"),
    accepted_values("fct_daypart_demand", "daypart", DAYPARTS),
    accepted_values("fct_daypart_demand", "member_casual", RIDER_TYPES),
    unique("fct_rider_summary", "member_casual"),
    not_null("fct_rider_summary", "member_casual"),
)

# Uniqueness checks on the raw table keys, to surface duplicates before staging removes them.
RAW_KEYS = (
    unique("raw_trips", "ride_id"),
    unique("raw_weather", "weather_time"),
    unique("raw_holidays", "holiday_date"),
)


def _candidate_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return check_no and offending_value per candidate row. The check's index replaces its three key columns."""

    def get_model_candidates(model: str) -> DataFrame:
        stack_args = []
        for check_no, check in enumerate(checks):
            if check.model == model:
                is_candidate = check.suspects()
                stack_args += [
                    F.when(is_candidate, check_no),
                    F.when(is_candidate, F.col(check.column_name).cast("string")),
                ]
        pairs = F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
            "check_no", "offending_value"
        )
        return tables[model].select(pairs)

    models = dict.fromkeys(check.model for check in checks)
    return reduce(DataFrame.union, map(get_model_candidates, models)).where(
        "check_no IS NOT NULL"
    )


def _is_uniqueness_check(checks: Sequence[Check]) -> Column:
    return F.col("check_no").isin(
        [check_no for check_no, check in enumerate(checks) if check.test == "unique"]
    )


def _confirm_violations(candidates: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the distinct candidates that violate their check, with their row_count."""
    candidate_counts = candidates.groupBy(candidates.columns).agg(
        F.count("*").alias("row_count")
    )
    return candidate_counts.where(
        (F.col("row_count") > 1) | ~_is_uniqueness_check(checks)
    )


def _failure_counts(checks: Sequence[Check]) -> Column:
    """Return an expression that aggregates violations into an array of failure counts, one per check."""
    weights = ("row_count" if check.test == "not_null" else "1" for check in checks)
    sums = (
        f"coalesce(sum(if(check_no = {check_no}, {weight}, 0)), 0)"
        for check_no, weight in enumerate(weights)
    )
    return F.expr(f"array({', '.join(sums)}) AS failures")


def _count_failures(candidates: DataFrame, checks: Sequence[Check]) -> list[int]:
    """Count the failures of each check.

    Keys are shuffled as 64-bit hashes. Only keys with a duplicate hash are reread and compared by value.
    """
    is_unique_check = _is_uniqueness_check(checks)
    value = F.col("offending_value")
    metrics = Observation()
    hashed = candidates.withColumn("digest", F.when(is_unique_check, F.xxhash64(value)))
    prefiltered = _confirm_violations(
        hashed.withColumn("offending_value", F.when(~is_unique_check, value)), checks
    )
    with materialized(
        prefiltered.observe(
            metrics, _failure_counts(checks), F.count("digest").alias("repeats")
        )
    ) as stored:
        if not metrics.get["repeats"]:
            return metrics.get["failures"]
        keys = hashed.where(is_unique_check)
        if metrics.get["repeats"] <= BROADCAST_DIGESTS:
            keys = keys.join(
                F.broadcast(stored.where(is_unique_check)),
                ["check_no", "digest"],
                "semi",
            )
        violations = stored.where(~is_unique_check).unionByName(
            _confirm_violations(keys, checks)
        )
        return violations.select(_failure_counts(checks)).first()[0]


def offending_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each value that violates a check, as a string, with its row count."""
    key_columns = (
        F.lit([getattr(check, name) for check in checks])[F.col("check_no")].alias(name)
        for name in CHECK_KEY
    )
    return _confirm_violations(_candidate_violations(tables, checks), checks).select(
        *key_columns, "offending_value", "row_count"
    )


def run_checks(tables: Tables, checks: Sequence[Check] = SUITE) -> Report:
    """Run all checks together. Failed checks are reported without raising or stopping the others."""
    candidates = _candidate_violations(tables, checks)
    outcomes = list(zip(checks, _count_failures(candidates, checks), strict=True))
    results = small_table(
        candidates.sparkSession,
        [
            (check.model, check.column_name, check.test, count, count == 0)
            for check, count in outcomes
        ],
        "model string, column_name string, test string, failures bigint, passed boolean",
    )
    return Report(results, failed=[check for check, count in outcomes if count])
