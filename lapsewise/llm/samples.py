"""Collect a size-limited sample of feature vectors to the driver for classifier training."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from lapsewise.llm.kernels.sparse import Sparse, read_vectors
from lapsewise.runtime.scratch import materialize


def collect_examples(
    examples: DataFrame, max_bytes: int
) -> tuple[np.ndarray, list[Sparse]]:
    """Collect labels and feature vectors from rows of ``turn``, ``label`` and ``features``.

    The input row count must already be bounded. Rows are taken in (``turn``, ``label``) order until
    their cumulative feature size reaches ``max_bytes``, so even a sample of very long texts fits in
    driver memory.
    """
    examples = materialize(examples)
    key_cols = ["turn", "label"]
    sizes = examples.select(*key_cols, length("features").alias("size"))
    preceding_bytes = F.sum("size").over(Window.orderBy(key_cols)) - col("size")
    selected_keys = sizes.withColumn("before", preceding_bytes).filter(
        col("before") < max_bytes
    )
    table = examples.join(broadcast(selected_keys), key_cols, "left_semi").toArrow()
    labels = table["label"].to_numpy()
    vectors = read_vectors(table["features"])
    order = np.lexsort((labels, table["turn"].to_numpy()))
    return labels[order], [vectors[row] for row in order]
