"""Serialization support for running task code on executors without this package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules' functions and classes by value with the tasks that use them."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
