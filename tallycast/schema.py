"""Constants shared by all jobs, and the declared schemas of the raw input tables."""

LEVELS = ("county", "state")
TARGETS = ("cases", "deaths")

# Regions are keyed by name (``geoid``) because FIPS codes can be missing, change or be shared.
REPORT_KEY = ["geoid", "date"]

# Rings of points with longitude x and latitude y. The first ring is the exterior, and the others are holes.
POLYGON_TYPE = "array<array<struct<x:double,y:double>>>"

_COUNTS_SCHEMA = "fips double, cases bigint, deaths bigint"
_SHAPES_SCHEMA = (
    "geoid string, statefp string, name string, aland bigint, awater bigint, "
    f"intptlat string, intptlon string, geometry {POLYGON_TYPE}"
)
_COUNTY_REPORTS_SCHEMA = f"report_id bigint, date date, county string, state string, {_COUNTS_SCHEMA}, published_at timestamp"
SCHEMAS = {
    "county_reports": _COUNTY_REPORTS_SCHEMA,
    "county_archive": _COUNTY_REPORTS_SCHEMA,
    "state_reports": f"report_id bigint, date date, state string, {_COUNTS_SCHEMA}, published_at timestamp",
    "feed_lines": "line_id bigint, file_name string, landed_at timestamp, line string",
    "county_shapes": _SHAPES_SCHEMA,
    "state_shapes": _SHAPES_SCHEMA,
    "county_polygons": f"polygon_id bigint, geoid string, geometry {POLYGON_TYPE}",
    "county_census": "response_id bigint, state_code string, fetched_at timestamp, body string",
    "state_census": "response_id bigint, fetched_at timestamp, body string",
    "reporting_units": "unit_fips string, unit_geoid string, replaces_members boolean, members array<string>",
    "ignored_territories": "state string",
    "forecast_requests": (
        "request_id bigint, geo_level string, target string, get_diff boolean, scale_data boolean, "
        "n_forecast int, ts_steps array<string>"
    ),
}
