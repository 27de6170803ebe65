"""Command-line interface: ``python -m verdigrid --config config.yaml [--steps ...]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace

from verdigrid.config import load_config
from verdigrid.errors import ConfigError
from verdigrid.plans.workflow import MODEL_CHOICES, STEPS, Workflow, resolve_steps
from verdigrid.session import build_session, configure_console_logging


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected workflow steps and print the action taken for each stage."""
    parser = argparse.ArgumentParser(
        prog="verdigrid",
        description="Forecast vegetation stress from imagery and weather.",
    )
    step_list = ", ".join(
        f"{number} {name}" for number, name in enumerate(STEPS, start=1)
    )
    parser.add_argument(
        "--config", default="config.yaml", help="YAML file with the settings"
    )
    parser.add_argument(
        "--input", help="folder of the landed tables, in place of input.data_dir"
    )
    parser.add_argument(
        "--steps", nargs="+", default=["all"], help=f"all, or any of: {step_list}"
    )
    parser.add_argument(
        "--model", choices=MODEL_CHOICES, default="both", help="what to train"
    )
    parser.add_argument(
        "--force", action="store_true", help="redo the steps even if they are done"
    )
    args = parser.parse_args(argv)

    configure_console_logging()
    try:
        steps, config = resolve_steps(args.steps), load_config(args.config)
    except (ConfigError, OSError) as error:
        parser.error(str(error))
    config = replace(config, data_dir=args.input or config.data_dir)

    run = Workflow(build_session(), config, steps, args.model, args.force).run()
    for name, action in run.stages.actions.items():
        print(f"{name}: {action}")
