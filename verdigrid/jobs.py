"""Run a single job from the command line: ``python -m verdigrid.jobs [NAME --input DIR]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from verdigrid import plans, streaming
from verdigrid.session import build_session, configure_console_logging

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs by name, discovered from each module's ``__all__``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, or list all jobs if no name is given."""
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="verdigrid-job",
        description="Run one job, or without a name list them all.",
    )
    parser.add_argument(
        "name", nargs="?", choices=jobs, metavar="NAME", help="the job to run"
    )
    parser.add_argument("--input", help="folder of the landed tables")
    parser.add_argument(
        "--out-dir", help="folder in which the job keeps its tables or models"
    )
    parser.add_argument(
        "--force", action="store_true", help="redo the work even if it is done"
    )
    parser.add_argument("--model-name", help="the saved model to evaluate")
    parser.add_argument(
        "--result", help="new folder for the result; else its first rows are shown"
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, job in jobs.items():
            print(f"{name:30}{get_job_description(job)}")
        return
    if args.input is None:
        parser.error("--input is needed to run a job.")
    job = jobs[args.name]
    forwarded_options = ("out_dir", "force", "model_name")
    job_kwargs = {
        name: value for name in forwarded_options if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.name} does not take --{name.replace('_', '-')}.")

    configure_console_logging()
    result_df = job(build_session(), args.input, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
