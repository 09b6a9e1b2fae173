"""Build the region dimension and its aligned panel from raw inputs."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallycast.forecasting.series import to_series
from tallycast.operators import regions
from tallycast.operators.panel import (
    Calendar,
    build_aligned_panel,
    collect_calendar,
    dense_panel,
    to_cells,
)
from tallycast.operators.scaling import DEFAULT_SCALERS, Scaler, scale
from tallycast.operators.units import (
    SHAPE_AGGREGATES,
    merge_shapes,
    with_unit_population,
)
from tallycast.plans.plugins import NO_PLUGINS, Plugins
from tallycast.reporting.audits import dimension_losses
from tallycast.schema import LEVELS, TARGETS
from tallycast.session import run_in_parallel
from tallycast.sources.boundaries import load_shapes
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import load_population
from tallycast.sources.reports import Reports, to_raw_reports, load_reports
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table


@dataclass(frozen=True)
class Features:
    """The reports, region dimension and derived panel for one geographic level.

    ``histories`` has one row per reporting region, with its reports for the dates in ``calendar``.
    ``codes`` maps each of these regions to its FIPS join key, ``places`` holds the shapes with
    their populations, and ``dimension`` is the result of joining the two.
    """

    reports: Reports
    calendar: Calendar
    histories: DataFrame
    places: DataFrame
    codes: DataFrame
    dimension: DataFrame
    fill: str
    scalers: Sequence[Scaler]

    @functools.cached_property
    def panel(self) -> DataFrame:
        """The gap-filled and differenced panel, aligned to the dimension."""
        return build_aligned_panel(
            self.histories, self.calendar, self.dimension, self.fill
        )

    @functools.cached_property
    def unaligned_panel(self) -> DataFrame:
        """The panel of all reporting regions, including those without a shape."""
        return dense_panel(self.histories, self.calendar, self.fill)

    def series(
        self,
        *targets: str,
        get_diff: bool = True,
        scale_data: bool = False,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return one model input series per target and region, daily or cumulative and optionally scaled."""
        return to_series(
            self.panel,
            *targets,
            get_diff=get_diff,
            scalers=self.scalers if scale_data else (),
            keep=keep,
        )

    def cells(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per region and date with the ``keep`` attributes and cumulative, daily and scaled counts."""
        name_cols = ["state"] if self.reports.level == "county" else []
        count_cols = [*TARGETS, *(f"new_{target}" for target in TARGETS)]
        scaled_cols = [
            scale(col(f"new_{target}"), self.scalers).alias(f"scaled_{target}")
            for target in TARGETS
        ]
        long_df = to_cells(self.panel, self.dimension.columns, *count_cols)
        return long_df.select(
            "geoid", "date", "pos", *name_cols, *keep, *count_cols, *scaled_cols
        )


def load_level_reports(
    inputs: Inputs, level: str, plugins: Plugins = NO_PLUGINS
) -> Reports:
    """Load the report history for the 'county' or 'state' level."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}, not {level!r}")
    raw = inputs[f"{level}_reports"]
    code_width = None
    n_rows = None
    if stored_table := inputs.stored(f"{level}_reports"):
        raw = to_raw_reports(raw)
        code_width = stored_table.properties["code_width"]
        n_rows = stored_table.properties.get("n_rows")
    cleaned = plugins.apply(plugins.clean_up, raw, inputs)
    # A clean-up plugin may map two stored regions to the same name, creating duplicate reports for a date.
    is_deduplicated = stored_table is not None and not plugins.clean_up
    return load_reports(
        cleaned, inputs["ignored_territories"], code_width, is_deduplicated, n_rows
    )


def build_observed_panel(
    reports: Reports, targets: Sequence[str] = TARGETS, fill: str = "zero"
) -> DataFrame:
    """Build a dense panel of all reporting regions, including those without a shape."""
    return dense_panel(reports.histories(targets), reports.calendar, fill)


def load_level_places(
    inputs: Inputs, level: str, plugins: Plugins = NO_PLUGINS
) -> DataFrame:
    """Load a level's shapes with their populations, merging in reporting units at the county level."""
    shapes = load_shapes(inputs[f"{level}_shapes"])
    population = load_population(inputs[f"{level}_census"], level)
    if level == "county":
        units = inputs["reporting_units"]
        shapes = merge_shapes(
            shapes, units, {**SHAPE_AGGREGATES, **plugins.unit_attributes}
        )
        population = with_unit_population(population, units, plugins.unit_population)
    return regions.with_population(shapes, population)


def build_features(
    inputs: Inputs,
    level: str,
    targets: Sequence[str] = TARGETS,
    fill: str = "zero",
    scalers: Sequence[Scaler] = DEFAULT_SCALERS,
    last_dates: int | None = None,
    plugins: Plugins = NO_PLUGINS,
    places: DataFrame | None = None,
) -> Features:
    """Build the features for one level. Histories are materialized because both the dimension and panel read them.

    The panel holds the ``targets`` counts for all dates, or only the most recent ``last_dates``. The
    dimension is the same in both cases and requires no targets. If only the reports have changed
    since a previous call, pass its ``places`` to avoid reloading the shapes and populations.
    """
    if last_dates and fill != "zero":
        raise ValueError("Carrying counts forward needs all dates")

    def load_histories() -> tuple[Reports, Calendar, DataFrame]:
        reports = load_level_reports(inputs, level, plugins)
        if reports.known_overview is None and targets and not last_dates:
            # Full histories contain every date, so deriving the calendar from them saves a scan of the reports.
            histories = materialize(reports.regions(targets), f"{level}-histories")
            return reports, collect_calendar(histories), histories
        calendar = reports.calendar[-last_dates:] if last_dates else reports.calendar
        start_date = calendar[0] if calendar != reports.calendar else None
        return (
            reports,
            calendar,
            materialize(reports.regions(targets, start_date), f"{level}-histories"),
        )

    def load_places() -> DataFrame:
        return (
            materialize(load_level_places(inputs, level, plugins), f"{level}-places")
            if places is None
            else places
        )

    (reports, calendar, histories), places = run_in_parallel(
        inputs.spark, load_histories, load_places
    )
    if level == "county":
        codes = regions.county_codes(histories, inputs["reporting_units"])
        dimension = regions.county_dimension(codes, places)
    else:
        codes = regions.state_codes(histories)
        dimension = regions.state_dimension(codes, places)
    dimension = plugins.apply(plugins.enrich, dimension, inputs)
    scalers = scalers if plugins.scalers is None else plugins.scalers
    return Features(
        reports, calendar, histories, places, codes, dimension, fill, scalers
    )


def build_levels(
    inputs: Inputs,
    targets: Sequence[str] = TARGETS,
    fill: str = "zero",
    last_dates: int | None = None,
) -> dict[str, Features]:
    """Run ``build_features`` for counties and states in parallel."""
    options = {"targets": targets, "fill": fill, "last_dates": last_dates}
    build_tasks = (
        functools.partial(build_features, inputs, level, **options) for level in LEVELS
    )
    return dict(zip(LEVELS, run_in_parallel(inputs.spark, *build_tasks), strict=True))


def write_dimension(features: Features, output: str) -> tuple[Table, Table]:
    """Write ``<level>_dimension``, and ``<level>_dimension_losses`` with the records excluded from it."""
    dimension = write_table(
        features.dimension, f"{output}/{features.reports.level}_dimension"
    )
    losses = dimension_losses(features.codes, features.places, dimension.read())
    return dimension, write_table(losses, f"{dimension.path}_losses")


def write_features(features: Features, output: str, keep: Sequence[str] = ()) -> Table:
    """Write ``<level>_features`` with one row per region and date."""
    return write_table(
        features.cells(keep), f"{output}/{features.reports.level}_features"
    )
