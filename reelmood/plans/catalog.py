"""Registry of predefined queries by name, used by the CLI."""

import inspect

from reelmood.plans import (
    corpus,
    deployment,
    evaluation,
    features,
    films,
    monitoring,
    sentiment,
    sequences,
    streams,
    training,
)

AREAS = (
    corpus,
    sentiment,
    films,
    sequences,
    features,
    training,
    deployment,
    evaluation,
    monitoring,
    streams,
)

QUERIES = {
    name: query
    for module in AREAS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
