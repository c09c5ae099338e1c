"""Save and load trained models so that later jobs can reuse them without retraining.

Text models, language profiles and vector indexes are written as Parquet through Spark, so any
storage accessible to the session works. Nothing is pickled, so loading never executes stored code.
"""

import dataclasses
import io
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import escape_glob

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Write a ``TextModel``, ``Profiles`` or ``VectorIndex`` to a new folder.

    The small arrays are written last, so an incomplete save cannot be loaded.
    """
    arrays = {}
    for name, value in vars(model).items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{folder}/{name}")
        elif dataclasses.is_dataclass(value):
            save_model(spark, value, f"{folder}/{name}")
        else:
            buffer = io.BytesIO()
            np.save(buffer, value, allow_pickle=False)
            arrays[name] = [buffer.getvalue()]
    spark.createDataFrame(pa.table(arrays)).write.parquet(f"{folder}/arrays")


def load_model(spark: SparkSession, model_class: type[Model], folder: str) -> Model:
    """Load a model written by :func:`save_model`. Index vectors are read lazily from ``folder``."""
    arrays = spark.read.parquet(escape_glob(f"{folder}/arrays")).first()

    def load_field(field: dataclasses.Field) -> object:
        if field.type is DataFrame:
            return spark.read.parquet(escape_glob(f"{folder}/{field.name}"))
        if dataclasses.is_dataclass(field.type):
            return load_model(spark, field.type, f"{folder}/{field.name}")
        array = np.load(io.BytesIO(arrays[field.name]))
        return array if field.type is np.ndarray else array.tolist()

    return model_class(*map(load_field, dataclasses.fields(model_class)))
