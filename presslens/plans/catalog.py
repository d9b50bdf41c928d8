"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presslens.plans import (
    comparisons,
    embeddings,
    features,
    incremental,
    lengths,
    loading,
    neural,
    preparation,
    profiles,
    readability,
    scoring,
    splits,
    tokens,
    training,
)

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    preparation,
    profiles,
    readability,
    tokens,
    splits,
    features,
    embeddings,
    training,
    scoring,
    comparisons,
    neural,
    lengths,
    incremental,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
