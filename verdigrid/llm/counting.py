"""Corpus-wide word counts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.arrays import Batches, slice_batches

_SLICE_BYTES = 4 << 20
_MAX_BUFFER_BYTES = 32 << 20


def count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return each ``word`` that ``tokenize`` finds in the ``text`` column, with its ``count``.

    ``text`` must not be null. Tasks pre-aggregate their counts in bounded memory, so frequent
    words add few rows to the shuffle.
    """

    def sum_counts(buffer: list[pa.StructArray]) -> list[pa.RecordBatch]:
        counts = pa.Table.from_struct_array(pa.concat_arrays(buffer))
        totals = counts.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return totals.rename_columns(["word", "count"]).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES, max_rows=1 << 14):
            if len(words := tokenize(batch["text"])):
                buffer.append(words.value_counts())
            if sum(counts.nbytes for counts in buffer) > _MAX_BUFFER_BYTES:
                yield from sum_counts(buffer)
                buffer = []
        if buffer:
            yield from sum_counts(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
