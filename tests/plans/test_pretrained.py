import json

import pytest

from citeloom.plans.disambiguation import pretrained

# Synthetic ONNX model with a single Gemm node that computes 1 - a / 2 - b / 4.
LINEAR_ONNX = bytes.fromhex(
    "08083a9c010a260a05696e7075740a07776569676874730a0462696173120864697374616e6365220447656d6d12066c696e6561722a1908"
    "02080110014207776569676874734a08000000bf000080be2a120801080110014204626961734a040000803f5a1b0a05696e70757412120a"
    "100801120c0a061204726f77730a020802621e0a0864697374616e636512120a100801120c0a061204726f77730a0208014202100d"
)


def test_json_weights_and_onnx_model_predict_same_distances(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(LINEAR_ONNX)
    (tmp_path / "model.json").write_text(
        json.dumps({"bias": 1, "weights": {"b": -0.25, "a": -0.5}}, indent=2)
    )
    pairs_df = spark.createDataFrame(
        [(1.0, 0.5), (None, 1.0), (None, None)], "a double, b double"
    )
    distances_df = pairs_df.select(
        pretrained.predict_linear(spark, str(tmp_path / "model.json")),
        pretrained.predict_onnx(spark, str(tmp_path / "model.onnx"), ["a", "b"]),
    )
    assert distances_df.collect() == [(0.375, 0.375), (0.75, 0.75), (1.0, 1.0)]
