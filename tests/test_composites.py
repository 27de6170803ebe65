"""Tests for grouping readings into median composites."""

from verdigrid.operators.imagery import compute_median_composite


def test_hash_sort_key_does_not_split_groups(spark, capsys):
    schema = "scene_id bigint, lon double, lat double, ndvi double, msi double"
    rows = [(1, 0.0, 0.5, 0.25, 1.0)] * 2 + [(2, -0.0, 0.5, 0.75, None)]
    composite_df = compute_median_composite(
        spark.createDataFrame(rows, schema), ["lon", "lat"], row_count=3
    )
    composite_df.explain()
    assert "xxhash64(lon" in capsys.readouterr().out
    assert composite_df.collect() == [(0.0, 0.5, 2, 0.5, 1.0)]
