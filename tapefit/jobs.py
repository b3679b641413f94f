"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapefit.plans import (
    auditing,
    collection,
    exploration,
    file_exchange,
    linear_models,
    loading,
    model_search,
    model_studies,
    model_upkeep,
    pooled_models,
    preparation,
    reporting,
    role_features,
    whole_runs,
)
from tapefit.streaming import observation_streams, page_streams, result_streams

MODULES = (
    collection,
    loading,
    file_exchange,
    preparation,
    role_features,
    linear_models,
    model_studies,
    model_search,
    pooled_models,
    model_upkeep,
    whole_runs,
    reporting,
    auditing,
    exploration,
    page_streams,
    observation_streams,
    result_streams,
)


def _is_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and _is_job(function)
}
