"""Model definitions, their dependencies, and lookup by name."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import conditions, durations, marts, trips
from pedalflow.schemas import INPUT_SCHEMAS
from pedalflow.sources.scratch import materialize
from pedalflow.sources.tables import input_fingerprint, read_input
from pedalflow.sources.warehouse import UNFINISHED, Layout, Warehouse


class ModelDefinition(NamedTuple):
    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]


MODEL_DEFINITIONS = {
    "stg_trips": ModelDefinition(trips.clean_trips, ("raw_trips",)),
    "stg_weather": ModelDefinition(conditions.clean_weather, ("raw_weather",)),
    "stg_holidays": ModelDefinition(conditions.clean_holidays, ("raw_holidays",)),
    "int_trips_enriched": ModelDefinition(
        conditions.enrich_trips, ("stg_trips", "stg_weather", "stg_holidays")
    ),
    "hourly_rides": ModelDefinition(marts.hourly_rides, ("stg_trips",)),
    "duration_rides": ModelDefinition(durations.duration_rides, ("stg_trips",)),
    "fct_daily_demand": ModelDefinition(
        marts.daily_demand, ("hourly_rides", "stg_weather", "stg_holidays")
    ),
    "fct_daypart_demand": ModelDefinition(
        marts.daypart_demand, ("hourly_rides", "stg_weather")
    ),
    "fct_hourly_pattern": ModelDefinition(marts.hourly_pattern, ("hourly_rides",)),
    "fct_rider_summary": ModelDefinition(durations.rider_summary, ("duration_rides",)),
}
# Equivalent transforms that shuffle less, for warehouse use. Unlike the definitions, these trigger a job when called.
_BULK_TRANSFORMS = {"stg_trips": trips.clean_trips_in_bulk}

CONDITIONS = ("stg_weather", "stg_holidays")
DATED_MARTS = ("fct_daily_demand", "fct_daypart_demand")
MARTS = (*DATED_MARTS, "fct_hourly_pattern", "fct_rider_summary")
# The pre-aggregated counts that all four marts are derived from.
MART_COUNTS = ("hourly_rides", "duration_rides")

# The published models of each layer. A layer reads only from upstream layers.
LAYERS = {
    "staging": ("stg_trips", *CONDITIONS),
    "intermediate": ("int_trips_enriched",),
    "marts": MARTS,
}

# Monthly partitioning for a small city, where daily partitions would produce too many small files.
MONTHLY_LAYOUTS = dict.fromkeys(("stg_trips", *DATED_MARTS), Layout.MONTH)


class Models:
    """Resolves input tables and models by name, as in `models["stg_trips"]`.

    Input tables are read from `folder`. Built models are read from `warehouse`, which defaults to the same
    folder, and all others are derived lazily. Queries over a built warehouse therefore do not clean the
    trips again.

    Marts change only when rebuilt. Every other model always reflects the raw tables: when those change, its
    stored rows become stale and it is recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse or Warehouse(spark, folder)
        self._given: dict[str, DataFrame] = {}
        self._derived: dict[str, tuple[tuple, DataFrame]] = {}

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Models":
        """Return the models of a warehouse that contains its own raw tables."""
        return cls(warehouse.spark, warehouse.root, warehouse)

    def using(self, **overrides: DataFrame) -> "Models":
        """Return a copy with the named tables overridden. Downstream models are derived from the overrides."""
        models = Models(self.spark, self.folder, self.warehouse)
        models._given = self._given | overrides
        return models

    def after_storing(self, names: Collection[str]) -> "Models":
        """Return a copy that reads the named models, just written from this instance, from the warehouse.

        A model that depends on an override has no fingerprint, so it would otherwise be recomputed on every use.
        """
        dependent_names = (
            name
            for name in names
            if name not in self._given and self._follows_from_given(name)
        )
        return self.using(
            **{name: self.warehouse.read(name) for name in dependent_names}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name in INPUT_SCHEMAS:
            return self._remembered(
                name,
                (self.stamp(name),),
                lambda _: read_input(self.spark, self.folder, name),
            )
        if self.is_built(name):
            return self.warehouse.read(name)
        compute, inputs = MODEL_DEFINITIONS[name]
        if name in _BULK_TRANSFORMS and self.warehouse.holds(name):
            compute = _BULK_TRANSFORMS[name]
        return self._remembered(
            name, tuple(self[input_name] for input_name in inputs), compute
        )

    def derive(self, name: str) -> DataFrame:
        """Compute the model from its current inputs, ignoring any stored version of it."""
        compute, inputs = MODEL_DEFINITIONS[name]
        return _BULK_TRANSFORMS.get(name, compute)(
            *(self[input_name] for input_name in inputs)
        )

    def stamp(self, name: str) -> str | None:
        """Return the combined fingerprint of a model's raw tables, or its stored fingerprint if any is missing."""
        if self._follows_from_given(name):
            return None
        if name in INPUT_SCHEMAS:
            return input_fingerprint(self.spark, self.folder, name)
        fingerprints = [
            self.stamp(input_name) for input_name in MODEL_DEFINITIONS[name].inputs
        ]
        return (
            "+".join(fingerprints)
            if all(fingerprints)
            else self.warehouse.table(name).stamp
        )

    def is_built(self, name: str) -> bool:
        """Return whether the model is read from the warehouse."""
        if self._follows_from_given(name) or not (
            stored_fingerprint := self.warehouse.table(name).stamp
        ):
            return False
        return name in MARTS or (
            stored_fingerprint != UNFINISHED and stored_fingerprint == self.stamp(name)
        )

    def is_stale(self, name: str) -> bool:
        """Return whether the warehouse has a stored version of the model that is no longer usable."""
        return self.warehouse.holds(name) and not self.is_built(name)

    def movements(self) -> DataFrame:
        """Return clean trips for queries that need neither coordinates nor rider type, which are cheaper to derive."""
        is_available = "stg_trips" in self._given or self.is_built("stg_trips")
        return (
            self["stg_trips"]
            if is_available
            else trips.clean_movements(self["raw_trips"])
        )

    def stored(self, name: str, *columns: str) -> DataFrame:
        """Return the model or selected columns, materialized if needed so that repeated reads do not recompute it."""
        df = self[name].select(*columns) if columns else self[name]
        return df if self.is_built(name) else materialize(df)

    def _remembered(
        self, name: str, inputs: tuple, compute: Callable[..., DataFrame]
    ) -> DataFrame:
        """Memoize `compute(*inputs)`, rebuilding the plan only when the inputs differ from the previous call."""
        if name not in self._derived or self._derived[name][0] != inputs:
            self._derived[name] = inputs, compute(*inputs)
        return self._derived[name][1]

    def _follows_from_given(self, name: str) -> bool:
        inputs = MODEL_DEFINITIONS[name].inputs if name in MODEL_DEFINITIONS else ()
        return name in self._given or any(map(self._follows_from_given, inputs))
