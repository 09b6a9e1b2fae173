"""Plugin hooks for adding custom steps to the feature pipeline."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallycast.operators.scaling import Scaler
from tallycast.operators.units import Aggregate, Aggregates, with_unit_population
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import load_population
from tallycast.sources.reports import infer_level

Step = Callable[[DataFrame, Inputs], DataFrame]


@dataclass(frozen=True)
class Plugins:
    """User-defined customizations for the feature, forecast and backtest jobs.

    ``steps``
        Registry of named transforms, each taking a DataFrame and the inputs.
    ``clean_up``, ``enrich``
        Ordered step names to apply to the reports before key assignment, and to the dimension, respectively.
    ``unit_population``, ``unit_attributes``
        Aggregations that compute a reporting unit's population and shape attributes from its members.
    ``scalers``
        Overrides the job's scalers. Any numeric column of the dimension may be a divisor.
    """

    steps: Mapping[str, Step] = field(default_factory=dict)
    clean_up: Sequence[str] = ()
    enrich: Sequence[str] = ()
    unit_population: Aggregate = F.sum
    unit_attributes: Aggregates = field(default_factory=dict)
    scalers: Sequence[Scaler] | None = None

    def __post_init__(self) -> None:
        if unknown_steps := {*self.clean_up, *self.enrich} - self.steps.keys():
            raise ValueError(f"No step is registered as {sorted(unknown_steps)}")

    def apply(
        self, step_names: Sequence[str], df: DataFrame, inputs: Inputs
    ) -> DataFrame:
        """Apply the named steps to ``df`` in order."""
        for name in step_names:
            df = self.steps[name](df, inputs)
        return df


NO_PLUGINS = Plugins()


def make_census_variable_step(
    variable: str, column: str, unit_aggregate: Aggregate = F.sum
) -> Step:
    """Create a step that enriches the dimension with an additional census variable, such as households."""

    def enrich(dimension_df: DataFrame, inputs: Inputs) -> DataFrame:
        level = infer_level(dimension_df)
        census_df = load_population(inputs[f"{level}_census"], level, variable)
        if level == "county":
            census_df = with_unit_population(
                census_df, inputs["reporting_units"], unit_aggregate
            )
        joined_df = dimension_df.join(
            census_df.select("fips", col("pop").alias(column)), "fips", "left"
        )
        return joined_df.select(*dimension_df.columns, column)

    return enrich
