"""Save and load fitted models and vector indexes, so later jobs can reuse them without refitting.

A model is stored as a small Parquet table with one named array per row. Nothing is pickled, so
loading cannot execute stored code. Saving fails if the path already exists.
"""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import fields

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tillcast.llm.centroids import CentroidGraph
from tillcast.llm.gru import Gru
from tillcast.llm.language import LanguageModel
from tillcast.llm.neighbours import IndexSettings, Router, VectorIndex
from tillcast.llm.quality import QualityModel
from tillcast.llm.toxicity import ToxicityModel
from tillcast.sources.storage import create_small_dataframe

Model = LanguageModel | QualityModel | ToxicityModel

ARRAYS_SCHEMA = "name string, content binary"


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _write_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    records = (
        {"name": name, "content": _serialize_array(array)}
        for name, array in arrays.items()
    )
    create_small_dataframe(spark, records, ARRAYS_SCHEMA).coalesce(1).write.parquet(
        path
    )


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(path).select("name", "content").collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a language, quality or toxicity model to a path that does not exist yet."""
    arrays = vars(model)
    if isinstance(model, LanguageModel):
        arrays = {"languages": model.languages, **model.network._asdict()}
    _write_arrays(spark, {"kind": type(model).__name__, **arrays}, path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by :func:`save_model`. Its scores are identical to the original's."""
    arrays = _read_arrays(spark, path)
    match str(arrays.get("kind")):
        case LanguageModel.__name__:
            network = Gru(*(arrays[name] for name in Gru._fields))
            return LanguageModel(tuple(arrays["languages"].tolist()), network)
        case QualityModel.__name__:
            metadata = tuple(arrays["metadata"].tolist())
            return QualityModel(arrays["table"], arrays["bias"].item(), metadata)
        case ToxicityModel.__name__:
            return ToxicityModel(
                arrays["weights"], arrays["bias"].item(), arrays["coupling"].item()
            )
    raise ValueError(f"{path} holds no language, quality or toxicity model")


def save_index(index: VectorIndex, path: str) -> None:
    """Write an index to ``path/vectors`` and ``path/router``.

    The router is written last, so a partially written index cannot be loaded.
    """
    router = index.router
    router_params = {
        "width": router.width,
        "longest": router.longest,
        "probe_ratio": router.probe_ratio,
    }
    index.vectors.write.parquet(f"{path}/vectors")
    arrays = router_params | vars(router.graph) | vars(router.settings)
    _write_arrays(index.vectors.sparkSession, arrays, f"{path}/router")


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by :func:`save_index`. Its vectors are read lazily, at search time."""
    arrays = _read_arrays(spark, f"{path}/router")
    router = Router(
        CentroidGraph(arrays["centroids"], arrays["links"]),
        arrays["width"].item(),
        arrays["longest"].item(),
        arrays["probe_ratio"].item(),
        IndexSettings(
            **{field.name: arrays[field.name].item() for field in fields(IndexSettings)}
        ),
    )
    return VectorIndex(router, spark.read.parquet(f"{path}/vectors"))
