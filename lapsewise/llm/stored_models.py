"""Save and load fitted classifiers, so that later batches are scored with the same model."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lapsewise.llm.language import LanguageModel, LanguageSettings
from lapsewise.llm.quality import QualityModel, QualitySettings
from lapsewise.runtime.files import Files

_MODEL_TYPES = {
    "LanguageModel": (LanguageModel, LanguageSettings),
    "QualityModel": (QualityModel, QualitySettings),
}


def save_model(
    spark: SparkSession, model: LanguageModel | QualityModel, path: str
) -> None:
    """Save the model to a directory that does not already contain one.

    Each array is stored as a Parquet table of its nonzero entries. The metadata is written last,
    so an interrupted save never leaves a loadable partial model.
    """
    fields = asdict(model)
    shapes = {
        name: value.shape
        for name, value in fields.items()
        if isinstance(value, np.ndarray)
    }
    for name in shapes:
        array = fields.pop(name)
        entries = pa.table(
            {"position": np.flatnonzero(array), "value": array[array != 0]}
        )
        spark.createDataFrame(entries).write.parquet(f"{path}/{name}")
    metadata = {"kind": type(model).__name__, "fields": fields, "shapes": shapes}
    Files(spark).publish_json(f"{path}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> LanguageModel | QualityModel:
    """Load a model written by ``save_model``. Its scores match the original's exactly."""
    metadata = Files(spark).read_json(f"{path}/model.json")
    model_class, settings_class = _MODEL_TYPES[metadata["kind"]]
    fields = _lists_to_tuples(metadata["fields"])
    fields["settings"] = settings_class(**_lists_to_tuples(fields["settings"]))
    for name, shape in metadata["shapes"].items():
        entries = spark.read.parquet(f"{path}/{name}").toArrow()
        fields[name] = np.zeros(shape, np.float32)
        fields[name].flat[entries["position"].to_numpy()] = entries["value"].to_numpy()
    return model_class(**fields)


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
