"""Model tests. Forecasts are evaluated on held-out months against a persistence (no-change) baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.support import month, run_sql, create_df
from verdigrid.plans.analysis import cell_zones
from verdigrid.sources.store import StoredTable
from verdigrid.sql_twins import load_sql_query

SAMPLE_SCHEMA_TEMPLATE = "cell_id string, obs_date date, {}, label double"


@pytest.fixture(scope="module")
def history(small_data):
    return run_sql(load_sql_query("archive_rows"), small_data).to_pandas()


def rmse(errors):
    return math.sqrt((errors**2).mean())


def rmse_ratio(forecasts, history, target_col="ndvi"):
    held_out = forecasts.merge(history[["cell_id", "obs_date", target_col]])
    if "dataset" in held_out:
        held_out = held_out[held_out.dataset == "test"]
    return rmse(held_out.actual - held_out.predicted) / rmse(
        held_out.actual - held_out[target_col]
    )


def make_two_group_samples(spark, low_label, high_label):
    rows = [
        (f"cell_{n}", month(0), [float(n % 2)], (low_label, high_label)[n % 2])
        for n in range(40)
    ]
    return create_df(
        spark, SAMPLE_SCHEMA_TEMPLATE.format("features array<double>"), rows
    )


def test_cell_zones_form_compact_clusters(spark, small_data):
    zones_pdf = cell_zones(spark, small_data).toPandas()
    profiles = np.stack(zones_pdf.profile)
    centroids = np.stack(
        [profiles[zones_pdf.zone == zone].mean(0) for zone in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances[zones_pdf.index, zones_pdf.zone], zones_pdf.distance, atol=1e-9
    )
    assert (distances.argmin(1) == zones_pdf.zone).mean() >= 0.95
    assert (zones_pdf.distance**2).sum() <= 0.25 * (
        (profiles - profiles.mean(0)) ** 2
    ).sum()
