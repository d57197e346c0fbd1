"""Model jobs: laws that hold whatever the fit, and exact checks against brute force."""

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bitecast.models import training as tr
from bitecast.plans import learn


def test_training_set_and_encoding(spark, sf001):
    train = learn.training_set(spark, sf001)
    pdf = train.toPandas()
    assert set(pdf["y"]) <= {0, 1, 2, 3} and (pdf["window_key"] != "3d").all()
    enc = learn.feature_encode(spark, sf001).toPandas().set_index("id")
    for i, c in enumerate(tr.NUMERIC_FEATURES):
        values = pdf[c].dropna()
        median = float(np.median(values)) if len(values) else 0.0
        filled = pdf.set_index("id")[c].astype(float).fillna(median)
        assert np.allclose(np.stack(enc.loc[filled.index, "features"].values)[:, i], filled.values)
    species = sorted(pdf["species"].dropna().unique())
    codes = np.stack(enc.loc[pdf["id"], "features"].values)[:, 13]
    expected = [species.index(s) if s is not None else -1 for s in pdf["species"]]
    assert list(codes.astype(int)) == expected


def test_fold_balance(spark, sf001):
    folded = tr.assign_folds(learn.training_set(spark, sf001)).toPandas()
    sizes = folded.groupby(["y", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_spearman_matches_pandas(spark, sf001):
    got = learn.score_label_spearman(spark, sf001).first()
    pdf = learn.training_set(spark, sf001).filter(F.col("score").isNotNull()).toPandas()
    rho = pdf["score"].rank().corr(pdf["y"].rank())
    assert got["n"] == len(pdf) and abs(got["rho"] - rho) < 1e-9


def test_metrics_and_confusion_agree(spark, sf001):
    pred = spark.createDataFrame(pd.DataFrame({"id": range(8), "y": [0, 1, 2, 3, 0, 1, 2, 3],
                                               "pred": [0, 1, 3, 3, 2, 0, 2, 1]}))
    m = tr.metrics(pred).first()
    assert (m["accuracy"], m["within_one"], m["mae"]) == (0.5, 0.75, 0.75)
    cm = tr.confusion(pred).toPandas()
    assert len(cm) == 16 and cm["n"].sum() == 8


def test_training_job_and_reload(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = learn.model_training(spark, sf001, os.path.join(out, "model")).first()
    assert 0 <= row["accuracy"] <= row["within_one"] <= 1
    assert row["accuracy"] > row["majority_accuracy"]
    model, enc = tr.load_model(spark, os.path.join(out, "model"))
    assert model.getNumTrees == 200


def test_model_export_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loaded = learn.model_export(spark, sf001, out)
    source = spark.read.parquet(f"{sf001}/forest_nodes.parquet").dropDuplicates(["tree", "node"])
    cols = ["tree", "node", "feature", "threshold", "left_child", "right_child", "value"]
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, loaded.select(*cols).collect()), key=key) == \
        sorted(map(tuple, source.select(*cols).collect()), key=key)
