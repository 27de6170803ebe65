"""Schemas and readers for the input tables: ``<data_dir>/<name>.parquet``, a file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.nulls import nan_to_null
from verdigrid.operators.skew import repartition_if_skewed

SCHEMAS = {
    "study_areas": """
        area_id bigint, area_name string, min_lon double, max_lon double, min_lat double,
        max_lat double, grid_size_km double, start_date date, end_date date,
        cloud_cover_max double""",
    "band_pixels": """
        scene_id bigint, sensed_at timestamp_ntz, published_at timestamp_ntz, cloud_pct double,
        lon double, lat double, b4 double, b8 double, b11 double, qa60 int""",
    "weather_downloads": """
        download_id bigint, sector_id bigint, north double, west double, south double,
        east double, month_start date, attempt int, fetched_at timestamp_ntz, file_bytes bigint,
        first_bytes binary, error_text string""",
    "weather_hourly": """
        download_id bigint, valid_time timestamp_ntz, latitude double, longitude double,
        t2m double, tp double, ssrd double, swvl1 double""",
    "weather_imports": """
        import_id bigint, file_id bigint,
        time_axes array<struct<axis_name: string, axis_ts: timestamp_ntz>>,
        readings array<struct<var_name: string, var_value: double>>""",
    "weather_files": "file_id bigint, file_name string, content binary",
    "daily_payloads": """
        payload_id bigint, cell_id string, lon double, lat double, fetched_at timestamp_ntz,
        http_status int, body string""",
    "index_readings": """
        cell_id string, obs_date date, lon double, lat double, ndvi double, msi double""",
    "cell_weather": """
        cell_id string, obs_date date, lon double, lat double, temperature_2m double,
        precipitation double, shortwave_radiation double, soil_moisture_0_to_7cm double""",
    "cell_history": """
        cell_id string, obs_date date, lon double, lat double, ndvi double, msi double,
        temperature_2m double, precipitation double, shortwave_radiation double""",
    "forecast_log": """
        cell_id string, obs_date date, model_name string, dataset string, actual double,
        predicted double""",
    "stage_lines": "file_id bigint, line_no int, line_text string",
    "imagery_replies": """
        reply_id bigint, area_id bigint, cell_id string, month_start date, http_status int,
        body string""",
    "month_file_replies": """
        reply_id bigint, area_id bigint, month_start date, http_status int, content binary""",
    "daily_replies": """
        reply_id bigint, area_id bigint, cell_id string, time_zone string, http_status int,
        body string""",
}

# Coordinates are never NaN, and a NaN cloud cover fails any "less than" filter. Reading these
# columns unchanged allows predicate pushdown to the file scan.
_NAN_PRESERVING_COLUMNS = {"lon", "lat", "longitude", "latitude", "cloud_pct"}

# Key columns of the tables whose rows hold raw text or binary content to parse.
_RAW_TABLE_KEYS = {
    "daily_payloads": ("payload_id",),
    "weather_files": ("file_id",),
    "stage_lines": ("file_id", "line_no"),
    "imagery_replies": ("reply_id",),
    "daily_replies": ("reply_id",),
}

DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(64 * 2**30)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, converting NaN measurements to null."""
    df = _replace_nan_with_null(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )
    return (
        repartition_if_skewed(df, *_RAW_TABLE_KEYS[name])
        if name in _RAW_TABLE_KEYS
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_table`, but stream the table's files in micro-batches of bounded size."""
    batch_limit = (
        {"maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(**batch_limit)
    # The file source accepts a single file only when its path is a glob pattern.
    return _replace_nan_with_null(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    replacements = {
        name: nan_to_null(name)
        for name in double_columns
        if name not in _NAN_PRESERVING_COLUMNS
    }
    return df.withColumns(replacements) if replacements else df
