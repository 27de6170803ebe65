"""Replay recorded responses from external services for the study areas' requests.

Each response is one attempt at a request, ordered by ``reply_id``. Monthly files get up to three
attempts; imagery samples and daily series get one. The first valid response completes a request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.operators.grid import (
    explode_area_months,
    build_grid_cells,
    build_monthly_requests,
)
from verdigrid.sources.downloads import MAX_ATTEMPTS
from verdigrid.sources.month_files import file_fault
from verdigrid.sources.parsing import with_columns_evaluated_once, strict_json_sql
from verdigrid.sources.payloads import parse_payloads

_INDEX_NAMES = {"ndvi": "NDVI", "msi": "MSI"}


def fetch_imagery_samples(areas_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return one row per cell and month with ``attempts``, ``fetched`` and the index values.

    A response is valid if it is strict JSON with a ``features`` array. Each index is read from the
    first feature's property of that name, and is null if the property is missing or not numeric.
    """
    join_keys = ["area_id", "cell_id", "obs_date"]
    requests_df = (
        build_grid_cells(areas_df)
        .withColumn("obs_date", explode_area_months())
        .select(*join_keys, "lon", "lat")
    )
    parsed_body_sql = strict_json_sql("features: array<variant>")
    parsed_df = with_columns_evaluated_once(
        responses_df,
        features=f"if(http_status < 400, {parsed_body_sql}.features, NULL)",
    )

    def numeric_property_sql(name: str) -> str:
        value = f"try_variant_get(get(features, 0), '$.properties.{name}')"
        is_numeric = f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        return f"if({is_numeric}, try_cast({value} AS double), NULL)"

    samples_df = parsed_df.selectExpr(
        "reply_id",
        "area_id",
        "cell_id",
        "month_start AS obs_date",
        "if(features IS NULL, NULL, octet_length(body)) AS fetched_bytes",
        *(
            f"{numeric_property_sql(name)} AS {column}"
            for column, name in _INDEX_NAMES.items()
        ),
    )
    return _join_first_response(requests_df, samples_df, join_keys)


def fetch_daily_series(
    areas_df: DataFrame, responses_df: DataFrame, timezone: str
) -> DataFrame:
    """Return ``attempts`` and ``fetched`` status for each cell of areas with a valid date range."""
    join_keys = ["area_id", "cell_id"]
    requests_df = (
        build_grid_cells(areas_df).filter("start_date <= end_date").select(*join_keys)
    )
    parsed_df = parse_payloads(
        responses_df.filter(F.col("time_zone") == timezone)
    ).selectExpr(
        "reply_id",
        *join_keys,
        "if(status = 'ok', octet_length(body), NULL) AS fetched_bytes",
    )
    return _join_first_response(requests_df, parsed_df, join_keys)


def fetch_monthly_files(
    areas_df: DataFrame, responses_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per area and month with ``attempts``, ``fetched`` and the file, if any.

    A response is valid if its file can be decoded. The file is returned in ``content``, with the
    response's ``reply_id`` as ``file_id``.
    """
    join_keys = ["area_id", "month_start"]
    attempt_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy("reply_id")
    )
    attempts_df = responses_df.withColumn("attempt", attempt_number).filter(
        F.col("attempt") <= max_attempts
    )
    valid_df = attempts_df.filter("http_status < 400").filter(
        file_fault("content").isNull()
    )
    first_valid_df = valid_df.groupBy(*join_keys).agg(
        F.min(F.struct("attempt", "reply_id", "content")).alias("got")
    )
    return (
        build_monthly_requests(areas_df)
        .join(first_valid_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            f"bigint(coalesce(got.attempt, {max_attempts:d})) AS attempts",
            "got IS NOT NULL AS fetched",
            "octet_length(got.content) AS fetched_bytes",
            "got.reply_id AS file_id",
            "got.content",
        )
    )


def _join_first_response(
    requests_df: DataFrame, responses_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join each request to its first response. A null ``fetched_bytes`` means it failed."""
    value_columns = responses_df.drop("reply_id", *join_keys).columns
    first_response_df = responses_df.groupBy(*join_keys).agg(
        *(F.min_by(name, "reply_id").alias(name) for name in value_columns)
    )
    joined_df = requests_df.hint("merge").join(
        first_response_df, list(join_keys), "left"
    )
    return joined_df.selectExpr(
        "*", "1L AS attempts", "fetched_bytes IS NOT NULL AS fetched"
    )
