"""A versioned store of what jobs have fitted: tables (scalers, calibrators, feature lists) and MLlib models.

Everything of one version is written first and its manifest last, so readers see a version
whole or not at all, and a stopped run leaves the one before in place.
"""

from __future__ import annotations

import uuid
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sportframe.sources import stage


class NothingStoredError(LookupError):
    """The store holds no complete version."""


def save_state(spark: SparkSession, root: str, tables: dict[str, DataFrame], models: dict[str, object]) -> None:
    """Add a version with these tables and models to the store at ``root``."""
    folder, items = f"{root}/items/{uuid.uuid4().hex}", []
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
        items.append((name, f"{folder}/{name}", None))
    for name, model in models.items():
        model.write().save(f"{folder}/{name}")
        items.append((name, f"{folder}/{name}", f"{type(model).__module__}:{type(model).__name__}"))
    stage.write_version(spark.createDataFrame(items, "name string, path string, kind string"), f"{root}/manifest")


def load_state(spark: SparkSession, root: str) -> dict[str, object]:
    """Tables and models of the latest version by name."""
    manifest = stage.read_latest(spark, f"{root}/manifest")
    if manifest is None:
        raise NothingStoredError(f"no fitted state at {root}")
    out: dict[str, object] = {}
    for name, path, kind in manifest.collect():
        if kind is None:
            out[name] = spark.read.parquet(path)
        else:
            module, _, model = kind.partition(":")
            out[name] = getattr(import_module(module), model).load(path)
    return out
