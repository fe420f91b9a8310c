"""Registry of queries by name, used by the CLI."""

import inspect

from brandloom.queries import (
    batch,
    dwell,
    estimates,
    features,
    loads,
    recall,
    serving,
    streams,
    training,
)

QUERIES = {
    name: function
    for module in (
        batch,
        loads,
        recall,
        features,
        training,
        serving,
        dwell,
        estimates,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}
