"""Batch inference over a text column with a user-supplied Python model."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Model = Callable[[list[str]], Iterable[Any]]
ModelLoader = Callable[[], Model]

MODEL_BATCH_SIZE = 64


def apply_model(
    spark: SparkSession,
    load_model: ModelLoader,
    text: Column,
    result_type: str,
    batch_size: int = MODEL_BATCH_SIZE,
) -> Column:
    """Return the model's prediction for each non-null text.

    ``load_model`` runs once per Python worker process and returns a function that maps a list of
    at most ``batch_size`` texts to one result per text. Any other number of results fails the job,
    since they could no longer be matched to their texts.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    # Worker processes keep broadcast values between tasks, so this dict caches the loaded model.
    model_cache = spark.sparkContext.broadcast({})

    @arrow_udf(result_type)
    def predict(texts: pa.Array) -> pa.Array:
        if "model" not in model_cache.value:
            model_cache.value["model"] = load_model()
        predictions = []
        for start in range(0, len(texts), batch_size):
            batch = texts.slice(start, batch_size).to_pylist()
            results = list(model_cache.value["model"](batch))
            if len(results) != len(batch):
                raise ValueError(
                    f"The model gave {len(results)} results for {len(batch)} texts."
                )
            predictions.append(pa.array(results, arrow_type))
        return pa.concat_arrays(predictions)

    return predict(text)
