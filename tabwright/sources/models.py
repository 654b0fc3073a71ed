"""Persistence for fitted feature stages: small values are stored as JSON, with lookup tables alongside as Parquet."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import fields, is_dataclass
from importlib import import_module
from typing import Any

from pyspark.sql import SparkSession

from tabwright.operators.lookup import Lookup
from tabwright.sources import files
from tabwright.sources.tables import write_table

_METADATA_FILE = "model.json"
_PACKAGE = __name__.partition(".")[0]


def invalidate_model(spark: SparkSession, model_dir: str) -> None:
    """Invalidate any existing model in ``model_dir`` so that readers never load a mix of old and new files."""
    files.write_text(spark, f"{model_dir}/{_METADATA_FILE}", "")


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a fitted stage from this library, or a list or mapping of such stages, overwriting any existing model."""
    tables = []

    def serialize(value: Any) -> Any:
        if isinstance(value, Lookup):
            n_bytes = value.measure()
            name = f"table{len(tables)}"
            tables.append(write_table(value.table, f"{model_dir}/{name}"))
            return {"lookup": name, "keys": value.keys, "n_bytes": n_bytes}
        if is_dataclass(value):
            serialized_fields = {
                field.name: serialize(getattr(value, field.name))
                for field in fields(value)
            }
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": serialized_fields,
            }
        if isinstance(value, Mapping):
            return {"entries": [[key, serialize(item)] for key, item in value.items()]}
        return (
            [serialize(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        )

    invalidate_model(spark, model_dir)
    files.write_text(
        spark, f"{model_dir}/{_METADATA_FILE}", json.dumps(serialize(model))
    )


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model written by ``save_model``. The directory is self-contained, so it can be moved after saving."""

    def deserialize_object(spec: dict) -> Any:
        if "lookup" in spec:
            table = spark.read.parquet(f"{model_dir}/{spec['lookup']}")
            return Lookup(table, spec["keys"], spec["n_bytes"])
        if "entries" in spec:
            return {key: deserialize(item) for key, item in spec["entries"]}
        is_library_module = spec["module"].startswith(f"{_PACKAGE}.")
        if not (
            is_library_module
            and is_dataclass(
                cls := getattr(import_module(spec["module"]), spec["class"])
            )
        ):
            raise ValueError(f"{spec['class']} is no part of a model")
        return cls(
            **{name: deserialize(value) for name, value in spec["fields"].items()}
        )

    def deserialize(value: Any) -> Any:
        if isinstance(value, dict):
            return deserialize_object(value)
        return (
            [deserialize(item) for item in value] if isinstance(value, list) else value
        )

    if not (metadata_json := files.read_text(spark, f"{model_dir}/{_METADATA_FILE}")):
        raise FileNotFoundError(f"{model_dir} holds no complete model")
    return deserialize(json.loads(metadata_json))
