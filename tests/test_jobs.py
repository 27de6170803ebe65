import inspect
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_file_mtimes
from verdigrid.jobs import get_all_jobs, main, get_job_description
from verdigrid.sql_twins import load_sql_query


def test_every_job_requires_only_spark_and_data_dir():
    for job in get_all_jobs().values():
        parameters = inspect.signature(job).parameters.values()
        assert [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]


def test_every_job_is_listed_and_documented(capsys):
    main([])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert name in listing and get_job_description(job) in listing
        assert f"`{name}`" in readme


def test_job_writes_result_and_reuses_stage_tables_unless_forced(
    spark, tiny_data, tmp_path, capsys
):
    command = [
        "feature_stage",
        "--input",
        tiny_data,
        "--out-dir",
        str(tmp_path / "stages"),
    ]
    main([*command, "--result", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, load_sql_query("feature_stage"), tiny_data)

    initial_mtimes = get_file_mtimes(tmp_path / "stages")
    main(command)
    assert "ndvi_lag_12" in capsys.readouterr().out
    assert get_file_mtimes(tmp_path / "stages") == initial_mtimes
    main([*command, "--force"])
    assert get_file_mtimes(tmp_path / "stages").items() > initial_mtimes.items()


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["harvest"], "invalid choice"),
        (["grid_cells"], "--input is needed"),
        (["grid_cells", "--input", "landed", "--force"], "does not take --force"),
    ],
)
def test_invalid_cli_arguments_are_rejected(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
