"""Deduplicate a published report history to one current report per region and date."""

from __future__ import annotations

import datetime
import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    length,
    lit,
    sort_array,
    struct,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallycast.functions.arithmetic import zero_pad
from tallycast.functions.series import last, drop_nulls
from tallycast.operators.latest import keep_latest_where
from tallycast.operators.partitioning import (
    REGION_CLUSTER_KEYS,
    cluster_by_region,
    build_skew_predicate,
    pack_rows_by_region,
    is_skewed_in_sample,
    sampled_region,
    compute_task_count,
)
from tallycast.operators.ranking import with_row_number
from tallycast.schema import REPORT_KEY, SCHEMAS, TARGETS
from tallycast.storage.scratch import materialize

log = logging.getLogger(__name__)

NAME_SEPARATOR = ", "

# Fields that encode a region's names and FIPS code. Numbers are cheaper to shuffle than strings.
IDENTITY_FIELDS = ("state_length", "code")

# Maximum number of ignored territories to apply as a scan filter; longer lists use an anti join.
MAX_LISTED_TERRITORIES = 1_000
# Maximum combined number of dates and skewed regions to collect; above it, all regions are treated as skewed.
MAX_TALLY_ROWS = 50_000

_SECONDS_PER_DAY = 86_400
_MAX_REPORT_ID = 2**63 - 1
_FIPS_CODE_SQL = "CASE WHEN fips BETWEEN 0 AND 1e15 THEN CAST(rint(fips) AS bigint) END"
_LATEST_PER_DATE_SQL = "filter(reports, (report, i) -> report.date IS DISTINCT FROM get(reports, i + 1).date)"


@dataclass(frozen=True)
class HistoryStats:
    """Summary statistics for a report history, computed in one aggregation by date.

    ``largest_code`` is the maximum FIPS code over all rows. ``standing_code`` is the maximum among
    the latest reports of each date, which cannot have been superseded.
    """

    calendar: tuple[datetime.date, ...]
    n_rows: int
    largest_code: int
    standing_code: int


@dataclass(frozen=True)
class Reports:
    """A loaded report history at the 'county' or 'state' level.

    ``keyed`` holds the rows with a region key, including superseded ones, with skewed regions
    already deduplicated. ``unkeyed`` holds the rows missing a region name. ``stored_code_width`` is
    the width that a stored history's FIPS codes were padded to. If ``all_standing``, no row is superseded.
    ``n_rows`` is an upper bound on the number of keyed rows, used only to choose the task count.
    """

    level: str
    keyed: DataFrame
    unkeyed: DataFrame
    n_rows: int
    known_overview: HistoryStats | None = None
    stored_code_width: int | None = None
    all_standing: bool = False

    @functools.cached_property
    def overview(self) -> HistoryStats:
        """The history's summary statistics. Triggers a scan unless they were computed during loading."""
        return self.known_overview or _build_history_stats(
            _days_and_crowded_regions(self.keyed)[0]
        )

    @property
    def calendar(self) -> tuple[datetime.date, ...]:
        """The distinct report dates across all regions, in ascending order."""
        return self.overview.calendar

    @functools.cached_property
    def code_width(self) -> int:
        """The number of digits in the longest FIPS code among current reports."""
        if self.stored_code_width:
            return self.stored_code_width
        max_code = self.overview.largest_code
        if len(str(max_code)) > len(str(self.overview.standing_code)):
            # The longest codes are rare and may appear only in superseded reports.
            (max_code,) = (
                self._standing(["code"])
                .selectExpr("coalesce(max(array_max(reports.code)), 0)")
                .first()
            )
        return len(str(max_code))

    def clean(self) -> DataFrame:
        """Return one row per current report, with its region names and zero-padded FIPS code."""
        by_region = self._standing(["report_id", *IDENTITY_FIELDS, *TARGETS])
        current_reports = by_region.selectExpr("geoid", "inline_outer(reports)")
        fips = zero_pad(col("code"), self.code_width).alias("fips")
        return current_reports.select(
            *REPORT_KEY, "report_id", *self._names(), fips, *TARGETS
        )

    def histories(self, targets: Sequence[str] = TARGETS) -> DataFrame:
        """Return one row per region, with its current reports in the arrays ``report_dates`` and ``report_<target>``."""
        return self._standing(targets).select("geoid", *_history_arrays(targets))

    def regions(
        self, targets: Sequence[str] = (), since: datetime.date | None = None
    ) -> DataFrame:
        """Return one row per region with its latest names and latest non-null FIPS code, ``own_fips``.

        If ``targets`` is given, also include the ``histories`` arrays, starting at ``since``. Reports
        are shuffled only when their counts are requested.
        """
        if not targets:
            regions = self._latest_identities()
        elif since is None:
            regions = self._standing([*IDENTITY_FIELDS, *targets]).withColumns(
                _latest_identity_columns()
            )
        else:
            recent = self._standing(
                ["code", *targets], self.keyed.filter(col("date") >= since)
            )
            regions = self._latest_identities(since).join(recent, "geoid", "left")
            regions = regions.withColumn("reports", coalesce("reports", array()))
            regions = regions.withColumn(
                "code", coalesce("code", _latest_identity_columns()["code"])
            )
        own_fips = zero_pad(col("code"), self.code_width).alias("own_fips")
        return regions.select(
            "geoid",
            *self._names(),
            own_fips,
            *(_history_arrays(targets) if targets else []),
        )

    def _latest_identities(self, since: datetime.date | None = None) -> DataFrame:
        """Return each region's ``IDENTITY_FIELDS``, using partial aggregation before the shuffle.

        The latest report is never superseded. If its code is null, an earlier code is used only if no
        revision removed it. The aggregate can usually determine that for regions with a single code,
        and defers to the caller when a current report on or after ``since`` is known to have one. The
        history is rescanned only if unresolved regions remain, to check all of their reports.
        """
        latest_report = F.max(struct("date", "report_id", *IDENTITY_FIELDS)).alias(
            "newest"
        )
        unique_code = when(
            (F.min("code") == F.max("code")) & _first_date_has_codes(), F.max("code")
        )
        needs_lookback = F.max("code").isNotNull()
        if since:
            needs_lookback &= ~_first_date_has_codes(since)
        by_region = self.keyed.withColumn("region_hash", xxhash64("geoid")).groupBy(
            *REGION_CLUSTER_KEYS
        )
        agg_df = by_region.agg(
            latest_report,
            unique_code.alias("only_code"),
            needs_lookback.alias("look_back"),
        )
        agg_df = agg_df.selectExpr(
            "geoid",
            "newest.state_length",
            "nvl(newest.code, only_code) AS code",
            "look_back",
        )
        latest = materialize(agg_df, "latest-reports")
        unresolved = materialize(
            latest.filter("code IS NULL AND look_back").select("geoid"),
            "uncoded-regions",
        )
        if unresolved.isEmpty():
            return latest.drop("look_back")
        full_histories = self._standing(
            ["code"], self.keyed.join(unresolved, "geoid", "left_semi")
        )
        fallback = full_histories.select(
            "geoid", _latest_identity_columns()["code"].alias("earlier")
        )
        return latest.join(fallback, "geoid", "left").selectExpr(
            "geoid", "state_length", "nvl(code, earlier) AS code"
        )

    def _names(self) -> list[Column]:
        return region_names() if self.level == "county" else []

    def _standing(
        self, fields: Sequence[str], subset: DataFrame | None = None
    ) -> DataFrame:
        """Collect a date-sorted ``reports`` array per region, keeping the highest ``report_id`` per date.

        Only the key and ``fields`` are read and shuffled. Uses ``subset`` if given, otherwise all ``keyed`` rows.
        """
        sort_keys = ["date"] if self.all_standing else ["date", "report_id"]
        columns = list(dict.fromkeys([*sort_keys, *fields]))
        df, n_tasks = subset, None
        if subset is None:
            df = self.keyed
            n_tasks = compute_task_count(self.keyed.sparkSession, self.n_rows)
        df = df.select("geoid", *columns)
        reports = collect_list(struct(*columns))
        if self.all_standing:
            # A stored history is already clustered by region.
            df = pack_rows_by_region(df)
            reports = flatten(collect_list(arrays_zip(*columns)))
        grouped = (
            cluster_by_region(df, n_tasks)
            .groupBy(*REGION_CLUSTER_KEYS)
            .agg(sort_array(reports).alias("reports"))
        )
        return (
            grouped
            if self.all_standing
            else grouped.selectExpr("geoid", f"{_LATEST_PER_DATE_SQL} AS reports")
        )


def load_reports(
    raw: DataFrame,
    ignored: DataFrame,
    code_width: int | None = None,
    all_standing: bool = False,
    n_rows: int | None = None,
) -> Reports:
    """Load reports keyed by region, excluding ignored territories. The highest ``report_id`` takes precedence.

    The history is shuffled once, by region. A lightweight initial scan finds the report dates and any
    skewed regions; only those regions are deduplicated by region and date before that shuffle.
    Set ``all_standing`` for a stored history: it has one row per region and date, so IDs need not be shuffled.
    It also cannot be skewed, so the initial scan is skipped if ``n_rows`` is given as well.
    """
    df = exclude_territories(raw, ignored)
    keyed = with_geoid(df).select(
        *REPORT_KEY,
        "report_id",
        state_length(),
        expr(_FIPS_CODE_SQL).alias("code"),
        *TARGETS,
    )
    unkeyed = df.filter(~_has_region_names(df))
    if all_standing and n_rows is not None:
        return Reports(
            infer_level(raw),
            keyed,
            unkeyed,
            n_rows,
            stored_code_width=code_width,
            all_standing=True,
        )
    daily_stats, is_skewed = _days_and_crowded_regions(keyed)
    stats = _build_history_stats(daily_stats)
    deskewed = keep_latest_where(keyed, is_skewed, REPORT_KEY, "report_id")
    log.info(
        "The %s history has %d rows on %d dates",
        infer_level(raw),
        stats.n_rows,
        len(stats.calendar),
    )
    return Reports(
        infer_level(raw),
        deskewed,
        unkeyed,
        stats.n_rows,
        stats,
        code_width,
        all_standing,
    )


def to_raw_reports(history: DataFrame) -> DataFrame:
    """Convert stored current reports to the raw schema. Reports from the feed are treated as the latest."""
    report_id = coalesce("report_id", lit(_MAX_REPORT_ID))
    return history.withColumns(
        {"report_id": report_id, "fips": col("fips").cast("double")}
    ).drop("geoid")


def infer_level(raw: DataFrame) -> str:
    """Return 'county' if the reports have a ``county`` column, otherwise 'state'."""
    return "county" if "county" in raw.columns else "state"


def with_geoid(df: DataFrame) -> DataFrame:
    """Drop rows with a null region name and add the ``geoid`` key: 'state, county', or just the state."""
    is_county_level = infer_level(df) == "county"
    geoid = (
        concat("state", lit(NAME_SEPARATOR), "county")
        if is_county_level
        else col("state")
    )
    return df.filter(_has_region_names(df)).withColumn("geoid", geoid)


def state_length() -> Column:
    """Return the state name's length, which lets ``region_names`` split ``geoid`` and avoids shuffling both names."""
    return length("state").alias("state_length")


def region_names() -> list[Column]:
    """Extract ``state`` and ``county`` from ``geoid``. Splits at ``state_length`` because both may contain commas."""
    return [
        expr("left(geoid, state_length) AS state"),
        expr(f"substring(geoid, state_length + {len(NAME_SEPARATOR) + 1}) AS county"),
    ]


def publication_delay() -> Column:
    """Return the days from ``date`` to the UTC date of ``published_at``, regardless of the session time zone."""
    return (
        floor(unix_seconds("published_at") / _SECONDS_PER_DAY) - unix_date("date")
    ).cast("int")


def exclude_territories(df: DataFrame, ignored: DataFrame) -> DataFrame:
    """Drop rows whose state is ignored from a batch or streaming DataFrame. Rows with a null state are kept."""
    ignored_states = [
        row.state
        for row in ignored.filter("state IS NOT NULL").take(MAX_LISTED_TERRITORIES + 1)
    ]
    if len(ignored_states) > MAX_LISTED_TERRITORIES:
        return df.join(ignored, "state", "left_anti").select(*df.columns)
    return df.filter(col("state").isNull() | ~col("state").isin(ignored_states))


def filter_region_rows(df: DataFrame, ignored: DataFrame) -> DataFrame:
    """Keep rows that belong to a region outside the ignored territories and add their ``geoid``."""
    return with_geoid(exclude_territories(df, ignored))


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a report history from CSV files with a header, using an explicit schema. Malformed rows fail the job.

    If there is no ``report_id`` column, IDs are assigned by file name and line order, so later lines take precedence.
    """
    schema = StructType.fromDDL(SCHEMAS["county_reports"])
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.csv(path, **options).columns
    if unknown_columns := set(header) - set(schema.names):
        raise ValueError(f"Unknown columns in {path}: {sorted(unknown_columns)}")
    df = spark.read.csv(path, StructType([schema[name] for name in header]), **options)
    if "report_id" in header:
        return df
    row_position = expr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    )
    return with_row_number(
        df.withColumn("_place", row_position), "report_id", ["_place"]
    ).drop("_place")


def _has_region_names(df: DataFrame) -> Column:
    return expr(
        "state IS NOT NULL AND county IS NOT NULL"
        if infer_level(df) == "county"
        else "state IS NOT NULL"
    )


def _latest_identity_columns() -> dict[str, Column]:
    return {
        "state_length": last(col("reports.state_length")),
        "code": last(drop_nulls(col("reports.code"))),
    }


def _first_date_has_codes(since: datetime.date | None = None) -> Column:
    """Check that all reports on a group's first date (from ``since``) have a code, so one survives deduplication."""
    date = when(col("date") >= since, col("date")) if since else col("date")
    first_date_with_code = F.min(when(col("code").isNotNull(), date))
    first_date_without_code = F.min(when(col("code").isNull(), date))
    return coalesce(
        first_date_with_code < first_date_without_code, first_date_with_code.isNotNull()
    )


def _history_arrays(targets: Sequence[str]) -> list[Column]:
    counts = (col(f"reports.{target}").alias(f"report_{target}") for target in targets)
    return [col("reports.date").alias("report_dates"), *counts]


def _days_and_crowded_regions(keyed: DataFrame) -> tuple[list[Row], Column | None]:
    """Compute per-date statistics over all rows and detect skewed regions from a sample, in a single scan."""
    sampled = keyed.select("date", "report_id", "code", sampled_region())
    stats_df = sampled.groupingSets([["date"], ["geoid"]], "date", "geoid").agg(
        expr("grouping(date) = 0 AS is_day"),
        expr("count(*) AS n_rows"),
        expr("coalesce(max(code), 0) AS largest_code"),
        expr("coalesce(max_by(code, report_id), 0) AS standing_code"),
    )
    rows = stats_df.filter(col("is_day") | is_skewed_in_sample()).take(
        MAX_TALLY_ROWS + 1
    )
    if len(rows) > MAX_TALLY_ROWS:
        return stats_df.filter("is_day").collect(), lit(True)
    return [row for row in rows if row.is_day], build_skew_predicate(
        [row.geoid for row in rows if not row.is_day]
    )


def _build_history_stats(days: Sequence[Row]) -> HistoryStats:
    return HistoryStats(
        calendar=tuple(sorted(day.date for day in days)),
        n_rows=sum(day.n_rows for day in days),
        largest_code=max((day.largest_code for day in days), default=0),
        standing_code=max((day.standing_code for day in days), default=0),
    )
