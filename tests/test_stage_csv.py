from datetime import date

import pytest

from tests.support import NAN, assert_rows_equal, get_file_mtimes, write_input_file
from verdigrid.errors import ConfigError
from verdigrid.plans.csv_stages import (
    csv_stage_workflow,
    run_csv_stages,
    stage_csv_export,
    stage_csv_load,
)
from verdigrid.plans.stages import StageStore

DAY = date(2014, 3, 1)
EDGE_CASE_IDS = [
    *(
        " padded ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        '\\"',
        "#note",
        "null",
    ),
    *(
        "line\nfeed",
        "carriage\rreturn",
        "both\r\nends",
        "\n",
        "end\r",
        "Zoë 🌾",
        "﻿mark",
        "a\0b",
    ),
]


def test_export_round_trips_edge_case_values(spark, tmp_path):
    rows = [
        (name, DAY, 0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308)
        for name in EDGE_CASE_IDS
    ]
    rows += [(None,) * 6] * 2 + [("old", date(1, 1, 1), 0.0, 0.0, 0.0, 0.0)]
    data_dir = write_input_file(
        tmp_path, "index_readings", [*rows, ("", DAY, 1.0, 2.0, NAN, None)]
    )
    exported = stage_csv_export(spark, data_dir, data_dir).collect()
    expected = [*rows, (None, DAY, 1.0, 2.0, None, None)]
    assert sorted(map(repr, map(tuple, exported))) == sorted(map(repr, expected))
    text = next(tmp_path.glob("index_readings_csv/**/*.csv")).read_text(
        encoding="utf-8"
    )
    assert text.startswith("date,cell_id,lon,lat,NDVI,MSI\n")
    assert "\n2014-03-01,,1.0,2.0,,\n" in text


def test_repeated_export_does_not_duplicate_rows(spark, tmp_path):
    for cell_id in "ab":
        data_dir = write_input_file(tmp_path, "index_readings", [(cell_id, DAY)])
        stage_csv_export(spark, data_dir, data_dir)
    csv_df = spark.read.csv(
        f"{data_dir}/index_readings_csv", header=True, recursiveFileLookup=True
    )
    assert_rows_equal(csv_df.select("cell_id"), [("a",), ("b",)])
    assert list(tmp_path.glob("index_readings_csv.replaced-*/*.csv"))


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    data_dir = write_input_file(tmp_path, "index_readings", [])
    (tmp_path / "index_readings_csv").mkdir()
    with pytest.raises(FileExistsError):
        stage_csv_export(spark, data_dir, data_dir)


def test_csv_stages_are_reused_unless_forced(spark, tmp_path):
    files = [
        ["date,cell_id,NDVI", '2014-03-01,a"b,0.5', '2014-04-01,a"b,0.5', "cut short"],
        ["date,cell_id,precipitation\r", '2014-03-01,a"b,2', '2014-03-01,a"b,2'],
        ["date,cell_id,soil_moisture_0_to_7cm,lon", '2014-03-01,a"b,0.3,70'],
    ]
    lines = [
        (f, n, text)
        for f, file in enumerate(files)
        for n, text in enumerate(file, start=1)
    ]
    out = tmp_path / "out"
    features = csv_stage_workflow(
        spark, write_input_file(tmp_path, "stage_lines", lines), str(out)
    )
    assert_rows_equal(
        features.select("cell_id", "lon", "precipitation", "ndvi_lag_1", "month"),
        [('a"b', None, 4.0, None, 3), ('a"b', None, 0.0, 0.5, 4)],
    )
    header = next(out.glob("features_csv/*.csv")).read_text().splitlines()[0].split(",")
    assert {"date", "NDVI_lag_1", "NDVI_MSI_ratio", "MSI_precip_interaction"} <= set(
        header
    )

    mtimes_before = get_file_mtimes(out)
    assert set(run_csv_stages(spark, str(out)).actions.values()) == {"reused"}
    assert get_file_mtimes(out) == mtimes_before
    forced_run = run_csv_stages(spark, str(out), ["features"], force=True)
    assert forced_run.actions == {"merged": "reused", "features": "built"}
    assert spark.read.csv(f"{out}/features_csv", header=True).count() == 2
    with pytest.raises(ConfigError, match="lacks a stage"):
        run_csv_stages(spark, str(tmp_path / "elsewhere"))


def test_load_uses_per_file_headers_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    files = [
        [
            "NDVI,cell_id,date,NDVI,ndvi\r",
            "-.5e1, a ,2014-03-01 00:00:00,junk,junk\r",
            "\r",
            "NDVI,cell_id,date,NDVI,ndvi",
            "nan,b,2014-03-01,,",
            "1,c,2014-03-01,",
            "1,,2014-03-01,,",
            "1,c,2014-02-30,,",
            "NaN,c,2014-03-01,,",
            " 1,c,2014-03-01,,",
            "1d,c,2014-03-01,,",
        ],
        ["cell_id,date", "d,2014-03-01", "d,2014-03-01", "d,2014-03-01\r\r"],
        ["cell_id", "e"],
        [""],
    ]
    lines = [
        (f, n, text)
        for f, file in enumerate(files)
        for n, text in enumerate(file, start=1)
    ]
    data_dir = write_input_file(tmp_path, "stage_lines", lines)
    loaded = stage_csv_load(spark, data_dir, data_dir).select(
        "cell_id", "obs_date", "ndvi", "msi"
    )
    assert_rows_equal(
        loaded, [(" a ", DAY, -5.0, None), *((name, DAY, None, None) for name in "bdd")]
    )
    assert_rows_equal(
        StageStore(spark, data_dir).table("quarantine/lines").read().drop("line_text"),
        [
            (0, 6, "field_count"),
            (0, 7, "no_cell_id"),
            (0, 8, "bad_date"),
            *((0, line_no, "bad_number") for line_no in (9, 10, 11)),
            (1, 4, "bad_date"),
            (2, 2, "bad_date"),
        ],
    )


def test_plain_files_preserve_line_numbers_across_input_splits(spark, tmp_path):
    for name, line_count in (("long.csv", 900), ("short.csv", 3)):
        lines = [
            "date,cell_id,NDVI",
            *(f"2014-03-01,{name},{n}" for n in range(2, line_count + 1)),
        ]
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty.csv").touch()
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    loaded = stage_csv_load(
        small_split_session, str(tmp_path), plain_files=True
    ).toPandas()
    assert loaded.cell_id.value_counts().to_dict() == {"long.csv": 899, "short.csv": 2}
    assert (loaded.line_no == loaded.ndvi).all()
