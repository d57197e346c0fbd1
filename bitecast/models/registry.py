"""Forests ready to serve: one format for trained and imported ones, and the switch between them.

A stored model has its trees as a node table, the codes of its categories, the medians of its
numbers, and a record of its features, classes and training. The registry keeps every version;
which of them is served is named by one small file that appears whole or not at all.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitecast.config import SETTINGS
from bitecast.models.training import Encoder, TrainedForest, read_json, write_json
from bitecast.operators.forest import FOREST_FEATURES, Forest, predicted_class
from bitecast.session import create_text, newest_text
from bitecast.sources.tables import SCHEMAS


@dataclass
class ServedModel:
    """A forest with the encoder of its features."""

    nodes: DataFrame
    encoder: Encoder
    meta: dict

    def score(self, df: DataFrame, out: str = "p") -> DataFrame:
        """Add the class probabilities of every row; the model's own feature lists pick the columns."""
        names = [f"_feature{i}" for i in range(len(self.encoder.numeric) + len(self.encoder.categorical))]
        encoded = self.encoder.transform(df, "_features")
        wide = encoded.select(*df.columns, *(F.col("_features")[i].alias(name) for i, name in enumerate(names)))
        return Forest.from_nodes(self.nodes).score_arrow(wide, names, out).select(*df.columns, out)


def imported(nodes: DataFrame) -> ServedModel:
    """An imported forest: its features are fixed, and a missing number counts as 0."""
    return ServedModel(nodes.dropDuplicates(["tree", "node"]),
                       Encoder(dict.fromkeys(FOREST_FEATURES, 0.0), {}, FOREST_FEATURES, []), {"origin": "imported"})


def save(model: ServedModel, path: str) -> None:
    """Write a model; the record comes last, so that a folder with a record is complete."""
    spark = model.nodes.sparkSession
    model.nodes.write.parquet(os.path.join(path, "nodes"))
    codes = spark.createDataFrame([], "feature string, value string, code double")
    for name, values in model.encoder.codes.items():
        codes = codes.unionByName(values.select(F.lit(name).alias("feature"), "value", "code"))
    codes.write.parquet(os.path.join(path, "codes"))
    write_json(spark, {**model.meta, "numeric": model.encoder.numeric, "categorical": model.encoder.categorical,
                       "medians": model.encoder.medians, "classes": list(SETTINGS.states)}, os.path.join(path, "metadata"))


def load(spark: SparkSession, path: str) -> ServedModel:
    """Read a stored model."""
    meta = read_json(spark, os.path.join(path, "metadata"))
    codes = spark.read.parquet(os.path.join(path, "codes"))
    encoder = Encoder(meta.pop("medians"), {c: codes.where(F.col("feature") == c).select("value", "code") for c in meta["categorical"]},
                      meta.pop("numeric"), meta.pop("categorical"))
    return ServedModel(spark.read.schema(SCHEMAS["forest_nodes"]).parquet(os.path.join(path, "nodes")), encoder, meta)


def trained(spark: SparkSession, forest: TrainedForest, encoder: Encoder, folder: str, meta: dict) -> ServedModel:
    """Turn a fitted forest into a servable model; ``folder`` takes a copy of its nodes."""
    path = os.path.join(folder, f"fitted-{uuid.uuid4().hex}")
    forest.nodes.write.parquet(path)
    return ServedModel(spark.read.parquet(path), encoder, {"origin": "trained", **meta})


class Registry:
    """All versions of the model under one folder, and which of them is served."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, model: ServedModel) -> str:
        """Store a new version, not yet served."""
        version = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        save(model, self.path(version))
        return version

    def path(self, version: str) -> str:
        return os.path.join(self.folder, "versions", version)

    def serve(self, version: str) -> None:
        """Switch to a complete version. Fails, and switches nothing, if it can't be read or another switch came first."""
        read_json(self.spark, os.path.join(self.path(version), "metadata"))
        last = newest_text(self.spark, os.path.join(self.folder, "served"))
        number = int(last[0]) + 1 if last else 0
        create_text(self.spark, os.path.join(self.folder, "served", f"{number:08d}"), version)

    def served_version(self) -> str | None:
        last = newest_text(self.spark, os.path.join(self.folder, "served"))
        return last[1] if last else None

    def served(self) -> ServedModel | None:
        """The model that scoring should use."""
        version = self.served_version()
        return None if version is None else load(self.spark, self.path(version))


def predictions(model: ServedModel, rows: DataFrame) -> DataFrame:
    """``id, y, pred`` of labelled rows."""
    return model.score(rows).select("id", "y", predicted_class(F.col("p")).alias("pred"))
