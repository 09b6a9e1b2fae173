"""Read populations from landed census API responses.

A response's ``body`` is a JSON array of arrays whose first array is the header. Requests can fail,
be retried or return revised data, so every body and every record is validated independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    expr,
    from_json,
    length,
    lit,
    size,
    struct,
    when,
)

from tallycast.functions.arithmetic import zero_pad
from tallycast.functions.expressions import prevent_inlining
from tallycast.operators.ranking import with_row_number
from tallycast.storage.scratch import materialize

# The header fields that make up a region's FIPS code at each level, in order.
CODE_FIELDS = {"county": ("state", "county"), "state": ("state",)}
POPULATION_VARIABLE = "POP"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(
    responses: DataFrame, level: str, variable: str = POPULATION_VARIABLE
) -> DataFrame:
    """Add ``cells``: the body's parsed arrays, header first, or null if the body is invalid."""
    # Spark's parser ignores text after the first JSON value; appending a second element forces it to parse the rest.
    wrapped = from_json(
        expr("'[' || body || ',[]]'"), "array<array<array<string>>>", _STRICT_JSON
    )
    is_table = expr(
        "size(_parsed) = 2 AND forall(get(_parsed, 0), cells -> cells IS NOT NULL)"
    )
    missing_columns = array_except(
        lit([variable, *CODE_FIELDS[level]]), expr("get(get(_parsed, 0), 0)")
    )
    cells = when(is_table & (size(missing_columns) == 0), col("_parsed")[0])
    return (
        responses.withColumn("_parsed", prevent_inlining(wrapped))
        .withColumn("cells", cells)
        .drop("_parsed")
    )


def parse_population_records(
    responses: DataFrame, level: str, variable: str = POPULATION_VARIABLE
) -> DataFrame:
    """Return one row per record, with ``pop`` and the code fields as strings, plus one per invalid response.

    Rejected rows have a ``reason`` ('bad_record' or 'unusable_answer') and their raw ``text``.
    Each response is parsed in a single task, but its records are repartitioned before validation.
    """
    header_names = {"pop": variable, **{field: field for field in CODE_FIELDS[level]}}
    header = expr("get(cells, 0)")
    column_indexes = struct(
        *(
            (array_position(header, name) - 1).cast("int").alias(key)
            for key, name in header_names.items()
        )
    )
    all_numeric = " AND ".join(
        rf"{key} RLIKE r'\A[0-9]{{1,15}}\z'" for key in header_names
    )
    reason = f"CASE WHEN record IS NULL THEN 'unusable_answer' WHEN {all_numeric} THEN NULL ELSE 'bad_record' END"
    rejected_text = "CASE reason WHEN 'unusable_answer' THEN body WHEN 'bad_record' THEN to_json(record) END"
    return (
        parse_responses(responses, level, variable)
        .filter("cells IS NULL OR size(cells) > 1")
        .select(
            "response_id",
            "cells",
            column_indexes.alias("place"),
            expr("if(cells IS NULL, body, NULL) AS body"),
        )
        .selectExpr(
            "* EXCEPT (cells)",
            "posexplode_outer(slice(cells, 2, size(cells))) AS (record_no, record)",
        )
        .repartition("response_id", "record_no")
        .selectExpr(
            "*", *(f"get(record, place.{key}) AS {key}" for key in header_names)
        )
        .withColumn("reason", expr(reason))
        .selectExpr(
            "response_id",
            "record_no",
            *header_names,
            "reason",
            f"{rejected_text} AS text",
        )
    )


def latest_population(records: DataFrame, level: str) -> DataFrame:
    """Return the latest valid population per FIPS code. Failed responses never overwrite earlier values.

    Codes may arrive with or without zero padding, so each part is padded to its longest valid form.
    ``records`` comes from ``parse_population_records`` and is read twice, so it should be a materialized table.
    """
    fields = CODE_FIELDS[level]
    valid_records = records.filter("reason IS NULL")
    widths = valid_records.select(
        struct(*(F.max(length(field)).alias(field) for field in fields))
    ).scalar()
    latest_records = valid_records.groupBy(
        *(col(field).cast("bigint").alias(field) for field in fields)
    ).agg(
        expr("CAST(max_by(pop, struct(response_id, record_no)) AS bigint) AS pop"),
        expr("max(response_id) AS response_id"),
    )
    fips = concat(*(zero_pad(col(field), col("widths")[field]) for field in fields))
    return latest_records.withColumn("widths", widths).select(
        fips.alias("fips"), "pop", "response_id"
    )


def load_population(
    responses: DataFrame, level: str, variable: str = POPULATION_VARIABLE
) -> DataFrame:
    """Compute ``latest_population`` from raw responses, parsing each response only once."""
    records = parse_population_records(responses, level, variable).drop("text")
    return latest_population(materialize(records, f"{level}-census-records"), level)


def population_rejects(records: DataFrame) -> DataFrame:
    """Return the responses and records that ``parse_population_records`` rejected, with their raw text."""
    return records.filter("reason IS NOT NULL").select(
        "response_id", "record_no", "reason", "text"
    )


def read_answer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file. File names start with the state code, and newer files take precedence."""
    files = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_path",
        "nullif(regexp_extract(_metadata.file_name, '^[0-9]{2}', 0), '') AS state_code",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )
    numbered = with_row_number(files, "response_id", ["fetched_at", "file_path"])
    return numbered.select("response_id", "state_code", "fetched_at", "body")
