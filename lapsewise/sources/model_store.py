"""Model registry that stores trained models and tracks the current champion."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.models.forest import ChurnModel, Forest
from lapsewise.runtime.files import Files, Journal


class ModelStore:
    """Stores each model in a directory with ``forest``, ``features.json`` and ``metrics.json``.

    A model is promoted to champion only after all its artifacts are written, so an interrupted
    save leaves the previous champion active. Earlier models are retained.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")
        self._files = Files(spark)
        self._journal = Journal(self._files, f"{self._root}/_champions")

    def publish(self, model: ChurnModel, metrics: dict) -> None:
        """Save the model and promote it to champion."""
        model_dir = self._files.new_folder(self._root, "model")
        model.forest.save(f"{model_dir.path}/forest")
        self._files.write_json(f"{model_dir.path}/features.json", model.features)
        self._files.write_json(f"{model_dir.path}/metrics.json", metrics)
        self._journal.append({"folder": model_dir.name})

    def champion_folder(self) -> str:
        entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"no model has been published in {self._root}")
        return f"{self._root}/{entry['folder']}"

    def load(self, model_dir: str | None = None) -> ChurnModel:
        """Load the model from ``model_dir``, defaulting to the champion."""
        model_dir = model_dir or self.champion_folder()
        features = tuple(self._files.read_json(f"{model_dir}/features.json"))
        return ChurnModel(features, Forest.open(self._spark, f"{model_dir}/forest"))

    def nodes(self, model_dir: str) -> DataFrame:
        """Return one row per tree node of the forest saved in ``model_dir``."""
        return self._spark.read.parquet(f"{model_dir}/forest/data")

    def champion_metrics(self) -> str | None:
        """Return the champion's metrics as unparsed JSON text, or None if unavailable."""
        if self._journal.latest() is None:
            return None
        path = f"{self.champion_folder()}/metrics.json"
        return self._files.read_text(path) if self._files.exists(path) else None
