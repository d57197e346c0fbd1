"""Serving models: conversion, storage and the switch between versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bitecast.models import registry
from bitecast.models import training as tr
from bitecast.operators.forest import FOREST_FEATURES, Forest, with_probabilities
from bitecast.plans import learn
from bitecast.session import create_text


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return learn.training_set(spark, sf001).persist()


@pytest.fixture(scope="module")
def fitted(rows):
    encoder = tr.Encoder.fit(rows)
    return tr.fit_forest(encoder.transform(rows), numTrees=12), encoder


def test_converted_forest_scores_like_the_fitted_one(spark, rows, fitted, tmp_path):
    forest, encoder = fitted
    registry.save(registry.trained(spark, forest, encoder, str(tmp_path), {"n_rows": 1}), f"{tmp_path}/model")
    model = registry.load(spark, f"{tmp_path}/model")
    assert model.meta["n_rows"] == 1 and model.encoder.medians == encoder.medians
    unseen = rows.limit(3).withColumn("species", F.lit("no such fish")).withColumn("id", -F.col("id") - 1)
    odd = rows.unionByName(unseen.withColumn("n_total", F.lit(None).cast("long")))
    expected = {r.id: r.p for r in tr.predict_forest(forest, encoder.transform(odd)).select("id", "p").collect()}
    got = {r.id: r.p for r in model.score(odd).select("id", "p").collect()}
    assert set(got) == set(expected) and len(got) == odd.count()
    assert all(np.allclose(got[i], expected[i]) for i in got)


def test_imported_forest_scores_as_before(spark, sf001, rows, tmp_path):
    nodes = spark.read.parquet(f"{sf001}/forest_nodes.parquet")
    registry.save(registry.imported(nodes), f"{tmp_path}/model")
    got = registry.load(spark, f"{tmp_path}/model").score(rows).select("id", "p")
    before = with_probabilities(rows.select("id", *FOREST_FEATURES), Forest.from_nodes(nodes)).select("id", "p")
    assert sorted(got.collect()) == sorted(before.collect())


def test_switch_needs_a_complete_version(spark, sf001, tmp_path):
    store = registry.Registry(spark, str(tmp_path))
    assert store.served() is None
    model = registry.imported(spark.read.parquet(f"{sf001}/forest_nodes.parquet"))
    first, second = store.add(model), store.add(model)
    assert store.served_version() is None
    store.serve(first)
    model.nodes.write.parquet(os.path.join(store.path("stopped"), "nodes"))  # a write that was cut short
    with pytest.raises(Exception):
        store.serve("stopped")
    assert store.served_version() == first
    store.serve(second)
    assert store.served_version() == second
    with pytest.raises(FileExistsError):
        create_text(spark, f"{tmp_path}/served/00000001", first)
    assert store.served_version() == second


def test_rollout_serves_the_better_model(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(tr, "forest_params", lambda **more: dict(numTrees=20, maxDepth=8, maxBins=256, seed=1))
    got = {r.model: r for r in learn.model_rollout(spark, sf01, store_dir=str(tmp_path)).collect()}
    assert set(got) == {"served", "candidate"} and got["served"].n == got["candidate"].n > 0
    better = got["candidate"].accuracy > got["served"].accuracy
    assert got["candidate"].published == better and got["served"].published != better
    store = registry.Registry(spark, str(tmp_path))
    assert store.served().meta["origin"] == ("trained" if better else "imported")
    again = {r.model: r for r in learn.model_rollout(spark, sf01, "2020-01-01", str(tmp_path)).collect()}
    assert again["served"].published and again["candidate"].accuracy is None
    assert store.served().meta["origin"] == ("trained" if better else "imported")


def test_retrained_scores_leave_served_columns(spark, sf001, monkeypatch):
    from bitecast.plans import scoring

    monkeypatch.setattr(tr, "forest_params", lambda **more: dict(numTrees=10, maxDepth=6, maxBins=256, seed=1))
    got = learn.retrained_scores(spark, sf001).collect()
    served = {(r.species, r.window_key, r.waterbody): (r.n_total, r.low_sample, r.state, r.score)
              for r in scoring.site_scores(spark, sf001).collect()}
    assert {(r.species, r.window_key, r.waterbody): (r.n_total, r.low_sample, r.served_state, r.served_score) for r in got} == served
    for r in got:
        assert (r.p is None and r.state == "inactive" and r.score == 0) if r.low_sample else abs(sum(r.p) - 1) < 1e-9
