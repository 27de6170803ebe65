"""CSV I/O for stage tables: lossless export, and permissive parsing of files from older runs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdigrid.functions.nulls import nan_to_null
from verdigrid.functions.variables import VARIABLES
from verdigrid.operators.skew import materialize_for_join
from verdigrid.sources.folders import Folder
from verdigrid.sources.parsing import with_columns_evaluated_once
from verdigrid.workspace import materialize

NUMERIC_COLUMNS = ("lon", "lat", "ndvi", "msi", *VARIABLES)

_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Quoted line breaks make a file unsplittable, so files are kept small enough for one task.
    "multiLine": "true",
    "maxRecordsPerFile": "2000000",
}

_LAYOUT_FILE = "_layout.json"

_DATE_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d)( 00:00:00)?\z"
_NUMBER_PATTERN = r"(nan|[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)"
_NUMBER_LIST_PATTERN = rf"^({_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*)?\z"


def to_header_name(column: str) -> str:
    """Return a column's CSV header: ``obs_date`` becomes ``date``; NDVI and MSI are uppercased."""
    if column == "obs_date":
        return "date"
    return re.sub(
        "(?<![a-z])(ndvi|msi)(?![a-z])", lambda match: match[0].upper(), column
    )


class CsvExport:
    """A directory of CSV files with headers, in which any reader sees each table row exactly once.

    A new export is written to a sibling staging directory and renamed into place once complete.
    The previous export is kept as ``<folder>.replaced-<id>`` and must be deleted manually.
    """

    def __init__(self, spark: SparkSession, location: str):
        parent, _, self._name = location.rstrip("/").rpartition("/")
        self._parent = Folder(spark, parent or ".")
        self.folder = Folder(spark, location)

    def exists(self) -> bool:
        return self.folder.holds(_LAYOUT_FILE)

    def replace(self, df: DataFrame) -> CsvExport:
        """Export ``df`` with the date column first. Raise if the path exists but is not an export."""
        if self._parent.holds(self._name) and not self.exists():
            raise FileExistsError(
                f"{self.folder.location} exists and is not a CSV export."
            )
        columns = []
        for name, dtype in sorted(
            df.dtypes, key=lambda column: column[0] != "obs_date"
        ):
            value = F.col(name)
            if dtype == "double":
                value = nan_to_null(value)
            elif dtype == "string":
                value = F.nullif(value, F.lit(""))
            columns.append(value.alias(to_header_name(name)))
        export_df = df.select(*columns)
        export_id = uuid.uuid4().hex
        staging_dir = f"{self._name}.draft-{export_id}"
        export_df.write.options(**_LOSSLESS_CSV_OPTIONS).csv(
            self._parent.path(staging_dir)
        )
        layout = {"schema": export_df.schema.jsonValue(), "columns": df.columns}
        self._parent.write_json(f"{staging_dir}/{_LAYOUT_FILE}", layout)
        if self.exists():
            self._parent.rename(self._name, f"{self._name}.replaced-{export_id}")
        self._parent.rename(staging_dir, self._name)
        return self

    def read(self) -> DataFrame:
        """Read the export, restoring the source table's column names, order and types."""
        layout = self.folder.read_json(_LAYOUT_FILE)
        reader = self.folder.spark.read.schema(StructType.fromJson(layout["schema"]))
        df = reader.options(**_LOSSLESS_CSV_OPTIONS).csv(self.folder.location)
        return df.select(
            *(F.col(to_header_name(name)).alias(name) for name in layout["columns"])
        )


def read_stage_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``.csv`` files as numbered lines, with the file path as ``file_id``.

    Large files are still read in splits: lines are numbered within each split, then offset by the
    number of lines in the preceding splits.
    """
    text_df = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select("file_id", "split", (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lines_df.join(
        materialize_for_join(offsets_df), ["file_id", "split"]
    ).selectExpr("file_id", "position + shift AS line_no", "line_text")


def parse_stage_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of unquoted CSV files into typed columns, using each file's header.

    ``problem`` is null for a valid line and otherwise holds the error code. Empty lines and
    repeated headers are dropped.
    """
    text_df = lines_df.withColumn(
        "line_text", F.regexp_replace("line_text", r"\r\z", "")
    )
    positions_sql = ", ".join(
        f"int(array_position(names, '{to_header_name(column)}')) - 1"
        for column in ("cell_id", "obs_date", *NUMERIC_COLUMNS)
    )
    headers_df = (
        text_df.filter("line_no = 1")
        .selectExpr("file_id", "line_text AS header", "split(line_text, ',') AS names")
        .selectExpr(
            "file_id",
            "header",
            "size(names) AS width",
            f"array({positions_sql}) AS positions",
        )
    )
    data_df = text_df.filter("line_no != 1 AND line_text != ''").join(
        materialize_for_join(headers_df), "file_id"
    )
    fields_df = with_columns_evaluated_once(
        data_df.filter("line_text != header"), fields="split(line_text, ',')"
    )
    mapped_df = with_columns_evaluated_once(
        fields_df,
        cell_id="coalesce(get(fields, positions[0]), '')",
        obs_date=f"try_cast(regexp_extract(get(fields, positions[1]), r'{_DATE_PATTERN}', 1) AS date)",
        numbers="transform(slice(positions, 3, size(positions)), n -> nullif(get(fields, n), ''))",
    )
    typed_df = with_columns_evaluated_once(
        mapped_df, amounts="try_cast(numbers AS array<double>)"
    )
    return typed_df.selectExpr(
        "file_id",
        "line_no",
        "cell_id",
        "obs_date",
        *(
            f"nanvl(amounts[{i}], NULL) AS {column}"
            for i, column in enumerate(NUMERIC_COLUMNS)
        ),
        f"""CASE
            WHEN size(fields) != width THEN 'field_count'
            WHEN cell_id = '' THEN 'no_cell_id'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN array_join(numbers, ',') NOT RLIKE r'{_NUMBER_LIST_PATTERN}' THEN 'bad_number'
        END AS problem""",
        "line_text",
    )


def find_files_with_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``file_id`` of each file whose header contains at least one of ``columns``."""
    header_names = F.split(F.regexp_replace("line_text", r"\r\z", ""), ",")
    has_any_column = F.arrays_overlap(
        header_names, F.lit([to_header_name(column) for column in columns])
    )
    return lines_df.filter((F.col("line_no") == 1) & has_any_column).select("file_id")
