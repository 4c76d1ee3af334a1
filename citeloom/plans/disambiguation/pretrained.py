"""Score signature pairs with a pretrained distance model, saved as linear weights or in ONNX format."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import or_zero
from citeloom.operators.neighbours import to_matrix
from citeloom.plans.disambiguation.features import (
    BLOCKING_KEY,
    TRAINING_COLUMNS,
    PAIR_FEATURES,
    build_block_pairs,
    signatures_stage,
)
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.workspace import Workspace

MAX_MODEL_BYTES = 1 << 30


def _read_model(spark: SparkSession, model_file: str) -> bytes:
    if SharedPath(spark, model_file).size() > MAX_MODEL_BYTES:
        raise ValueError(f"{model_file} is too large to be sent to every executor")
    return bytes(spark.read.format("binaryFile").load(model_file).first().content)


def predict_linear(spark: SparkSession, model_file: str) -> Column:
    """Build a prediction expression from a linear model saved as ``{"bias": 1, "weights": {"cosine": -0.5}}``.

    Missing feature values are treated as 0.
    """
    model = json.loads(_read_model(spark, model_file))
    terms = (or_zero(name) * float(weight) for name, weight in model["weights"].items())
    return sum(terms, F.lit(float(model["bias"])))


def predict_onnx(
    spark: SparkSession, model_file: str, features: Sequence[str]
) -> Column:
    """Return the first output of an ONNX model whose only input is a float matrix with one column per feature.

    Missing feature values are treated as 0. The model is loaded once per task and runs inference in batches.
    """
    broadcast_model = spark.sparkContext.broadcast(_read_model(spark, model_file))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            broadcast_model.value, options, providers=["CPUExecutionProvider"]
        )
        for batch in batches:
            outputs = session.run(
                None, {session.get_inputs()[0].name: to_matrix(batch)}
            )
            yield pa.array(outputs[0].reshape(len(batch), -1)[:, 0].astype(np.float64))

    return score(F.array(*(or_zero(name).cast("float") for name in features)))


def score_pairs_with_model(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    out_dir: str | None = None,
    features: Sequence[str] = PAIR_FEATURES,
) -> DataFrame:
    """Store the predicted ``distance`` for every signature pair in a name block.

    A ``.json`` file is read as a linear model with a ``bias`` and ``weights`` keyed by feature name. Any other file
    is read as an ONNX model, which receives the ``features`` in the given order.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    is_linear = str(model_file).lower().endswith(".json")
    prediction = (
        predict_linear(spark, model_file)
        if is_linear
        else predict_onnx(spark, model_file, features)
    )
    distance = prediction.alias("distance")
    pairs = build_block_pairs(signatures_stage(workspace).drop(*TRAINING_COLUMNS))
    return workspace.store(
        "signature_distances",
        pairs.select("record_a", "record_b", *BLOCKING_KEY, distance),
    )
