"""Validate the daily CSV feed line by line, so that a malformed line never affects another."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    row_number,
    split,
    substr,
    transform,
    when,
)

from tallycast.functions.expressions import prevent_inlining


class FeedField(NamedTuple):
    """A feed field definition: its SQL type, its validation regex, and whether it is required."""

    name: str
    type: str
    pattern: str | None
    required: bool


# The feed's fields in file order.
FEED_SCHEMA = (
    FeedField("date", "date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", required=True),
    FeedField("county", "string", None, required=False),
    FeedField("state", "string", None, required=False),
    FeedField("fips", "double", "[0-9]{1,15}([.]0)?", required=False),
    FeedField("cases", "bigint", "[0-9]{1,18}", required=True),
    FeedField("deaths", "bigint", "[0-9]{1,18}", required=False),
)
FEED_COLUMNS = [field.name for field in FEED_SCHEMA]
FEED_HEADER = ",".join(FEED_COLUMNS)

# Matches a quoted, unquoted or empty field and its comma. Possessive quantifiers prevent backtracking on long lines.
_CSV_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|),'


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` of a batch or streaming DataFrame, adding six typed fields and a rejection ``reason``.

    Headers and empty lines are skipped. ``reason`` is null for a valid line. Otherwise it is
    'fields' (wrong field count or an unclosed quote) or the name of the first invalid field, and
    all six values are null.
    """
    line = col("line")
    tokenized = lines.filter(~line.isin("", FEED_HEADER)).withColumn(
        "_texts", prevent_inlining(_fields(line))
    )
    fields = [
        (field, nullif(get("_texts", index), lit("")))
        for index, field in enumerate(FEED_SCHEMA)
    ]
    reason = when(~array_size("_texts").eqNullSafe(len(FEED_SCHEMA)), "fields")
    for field, text in fields:
        if field.pattern:
            reason = reason.when(~_is_valid(field, text), field.name)
    is_valid_line = col("reason").isNull()
    values = [
        when(is_valid_line, text.try_cast(field.type)).alias(field.name)
        for field, text in fields
    ]
    return tokenized.withColumn("reason", prevent_inlining(reason)).select(
        *lines.columns, *values, "reason"
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation in ``parse_feed``."""
    return parsed.filter("reason IS NULL").select(
        *_lineage_columns(parsed), *FEED_COLUMNS
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that ``parse_feed`` rejected, with their raw text and reason."""
    return parsed.filter("reason IS NOT NULL").select(
        *_lineage_columns(parsed), "line", "reason"
    )


def line_order() -> Column:
    """Return a line's unique sort key, which is independent of when and in which batch the line is read.

    Table lines sort first, by id. Lines from landed files follow, by file time, file name and line number.
    """
    return expr(
        "struct(file_time, if(file_time IS NULL, NULL, file_name) AS landed_file, line_id)"
    )


def with_file_metadata(text_files: DataFrame) -> DataFrame:
    """Select each ``line`` with its file name, file time and block offset from a batch or streaming text source."""
    file_columns = (
        "_metadata.file_name",
        "_metadata.file_modification_time AS file_time",
    )
    return text_files.selectExpr(
        *file_columns, "_metadata.file_block_start AS block", "value AS line"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_id`` to ``with_file_metadata`` rows. Blocks are numbered separately, then offset."""
    block_key = ["file_name", "file_time", "block"]
    line_offset = F.sum("count").over(
        Window.partitionBy(*block_key[:2]).orderBy("block")
    ) - col("count")
    offsets = lines.groupBy(*block_key).count().withColumn("before", line_offset)
    block_row_number = row_number().over(
        Window.partitionBy(*block_key).orderBy("place")
    )
    numbered = lines.withColumn("place", monotonically_increasing_id()).withColumn(
        "within", block_row_number
    )
    return numbered.join(offsets, block_key).selectExpr(
        "before + within AS line_id", "file_name", "file_time", "line"
    )


def _lineage_columns(lines: DataFrame) -> list[Column | str]:
    """Return the columns that identify a line's source. ``file_time`` is only set for landed files."""
    file_time = (
        "file_time"
        if "file_time" in lines.columns
        else expr("timestamp(NULL) AS file_time")
    )
    return ["line_id", "file_name", file_time]


def _fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if it contains quotes and isn't exactly six complete fields."""
    terminated = concat(line, lit(","))
    unquoted = transform(
        regexp_extract_all(terminated, lit(_CSV_FIELD_PATTERN)), _unquote
    )
    is_complete = terminated.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN}){{{len(FEED_SCHEMA)}}}\z"
    )
    return when(~line.contains('"'), split(line, ",")).when(is_complete, unquoted)


def _unquote(text: Column) -> Column:
    unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"'), unescaped).otherwise(text)


def _is_valid(field: FeedField, text: Column) -> Column:
    is_parseable = (
        text.rlike(rf"\A{field.pattern}\z") & text.try_cast(field.type).isNotNull()
    )
    return is_parseable if field.required else text.isNull() | is_parseable
