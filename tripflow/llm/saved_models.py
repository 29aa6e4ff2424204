"""Save and load fitted models as JSON so that later batches of a corpus can be scored consistently."""

from __future__ import annotations

import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from tripflow.llm.additive_model import AdditiveModel, Term
from tripflow.llm.isolation_forest import IsolationForest
from tripflow.llm.quality_rules import AnomalyRule
from tripflow.llm.toxicity import SeverityModel
from tripflow.sources.storage import Storage

Model = AdditiveModel | AnomalyRule | SeverityModel

SERIALISABLE_CLASSES = {
    cls.__name__: cls
    for cls in (AdditiveModel, Term, AnomalyRule, IsolationForest, SeverityModel)
}


def _encode(value: object) -> dict:
    if isinstance(value, np.ndarray):
        return {"array": value.tolist(), "dtype": value.dtype.name}
    return {
        "class": type(value).__name__,
        **{field.name: getattr(value, field.name) for field in fields(value)},
    }


def _decode(entries: dict) -> object:
    if "array" in entries:
        return np.array(entries["array"], entries["dtype"])
    cls = SERIALISABLE_CLASSES[entries.pop("class")]
    return cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entries.items()
        }
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write the model to a new file on any file system accessible to Spark."""
    storage = Storage(spark)
    if storage.exists(path):
        raise FileExistsError(path)
    storage.write_text(path, json.dumps(model, default=_encode))


def load_model(spark: SparkSession, path: str) -> Model:
    return json.loads(Storage(spark).first_line(path), object_hook=_decode)
