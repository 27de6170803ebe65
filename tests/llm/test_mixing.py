import numpy as np
import pytest

from tests.llm.corpus import documents
from tests.support import assert_rows_equal, create_df
from verdigrid.llm.mixing import plan_curriculum, build_training_order
from verdigrid.llm.queries import source_mix

SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_targets_are_capped_and_excess_is_redistributed(spark, tmp_path):
    # Sorted by code point with null last, the sources have weights 1, 2, 3 and 1.
    sizes_by_source = {"B": [10] * 70, "a": [10] * 9, "é": [5, 5], None: [10] * 20}
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate([*rows, (None, "a"), (" \n", "B")])
    ]
    documents(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    mix = source_mix(spark, str(tmp_path)).toPandas()
    assert sorted(mix.doc_id) == list(range(len(rows)))
    assert mix.first_position.dropna().is_monotonic_increasing
    assert (mix.taken <= 3 * mix["size"]).all()
    for source, target in {"B": 350, "a": 270, "é": 30, None: 350}.items():
        source_rows = mix[[rows[doc_id][2] == source for doc_id in mix.doc_id]]
        assert set(source_rows.source_size) == {sum(sizes_by_source[source])}
        assert source_rows.target.tolist() == pytest.approx([target] * len(source_rows))
        assert source_rows.taken.sum() == target


def test_positions_match_inverse_of_cumulative_schedules(spark):
    weights = {"early": [3.0, 1.0, 0.0], "late": [0.0, 0.0, 5.0]}
    rows = [(n, "w " * 10, source) for n, source in enumerate([*weights] * 100)]
    rows += [(None, "w " * 10, "early"), rows[0], (900, "w " * 1980, "unscheduled")]
    docs = documents(spark, rows, SCHEMA)
    schedules_df = create_df(spark, SCHEDULE_SCHEMA, weights.items())
    order_df = build_training_order(plan_curriculum(docs, schedules_df))
    samples = order_df.select(
        "position", "document.source", "document.doc_id"
    ).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )

    progress = (np.arange(200_000) + 0.5) / 200_000
    rates = {
        name: np.interp(progress, [0, 0.5, 1], schedule)
        for name, schedule in weights.items()
    }
    cumulative_demands = {
        name: 2000 * rate.cumsum() / rate.sum() for name, rate in rates.items()
    }
    assert {sample.source for sample in samples} == set(cumulative_demands)
    for name, demand in cumulative_demands.items():
        expected = sum(cumulative_demands.values())[
            np.searchsorted(demand, np.arange(5, 2000, 10))
        ]
        actual = [sample.position for sample in samples if sample.source == name]
        np.testing.assert_allclose(actual, expected, atol=0.6)

    rerun_df = build_training_order(
        plan_curriculum(docs.repartition(3), schedules_df, bucket_bits=1)
    )
    assert_rows_equal(
        rerun_df.select("position", "document.source", "document.doc_id"),
        map(tuple, samples),
    )


@pytest.mark.parametrize(
    "schedules", [[("a", [1.0, -1.0])], [("a", [1.0] * 2), ("b", [1.0] * 3)]]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="one schedule"):
        plan_curriculum(
            documents(spark, [], SCHEMA), create_df(spark, SCHEDULE_SCHEMA, schedules)
        )
