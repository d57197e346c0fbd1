"""Growing forests: the first split against brute force, and many rows in reasonable time."""

import time

import numpy as np
from bitecast.models import training as tr


def entropy(y):
    share = np.bincount(y, minlength=4) / len(y)
    return -sum(p * np.log(p) for p in share if p) * len(y)


class Once:
    """Takes every row once and tries all features."""

    def poisson(self, mean, size):
        return np.ones(size, int)

    def random(self, shape):
        return np.tile(np.arange(shape[1]), (shape[0], 1))


def test_settings_are_compared_on_folds_encoded_once(spark, monkeypatch):
    rows = spark.range(200).selectExpr("id", "cast(id % 4 as int) y", "cast(id % 7 as string) species", "'today' window_key",
                                       "'lake' top_waterbody", *[f"cast(id % {i + 3} as double) {c}" for i, c in enumerate(tr.NUMERIC_FEATURES)])
    folded = tr.assign_folds(rows, 2).persist()
    settings = [dict(numTrees=3, maxDepth=d, seed=1) for d in (1, 5)]
    alone = [tr.metrics(tr.out_of_fold(folded, tr.forest_fit_predict(**s), 2)).first().accuracy for s in settings]
    fits = []
    monkeypatch.setattr(tr.Encoder, "fit", classmethod(lambda cls, *a, fit=tr.Encoder.fit.__func__: fits.append(1) or fit(cls, *a)))
    assert tr.forest_accuracies(folded, settings, 2) == alone
    assert len(fits) == 2
