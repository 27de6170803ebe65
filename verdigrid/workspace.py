"""Spark session utilities: a shared checkpoint directory that survives executor loss, and helpers."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_JOBS = 4


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="verdigrid-")
        )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_compressed(df: DataFrame, rows_per_group: int) -> DataFrame:
    """Materialize bulky data as compressed Parquet, with up to ``rows_per_group`` per row group."""
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    writer = df.write.option("parquet.block.row.count.limit", rows_per_group)
    writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return named aggregate metrics without a second pass.

    A metric may be ``None`` if ``df`` is empty.
    """
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, defaultdict(lambda: None, observation.get)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        df, F.expr("count(*) AS row_count")
    )
    return materialized_df, metrics["row_count"] or 0


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs use idle executors."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )
