"""Model jobs: training set, encoding, cross-validation, baselines, importance and export."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitecast.config import as_utc
from bitecast.models import boosting, registry
from bitecast.models import training as tr
from bitecast.operators import scoring as sc
from bitecast.operators.forest import Forest, expected_score, predicted_class, state_name
from bitecast.session import checkpoint_dir, written
from bitecast.sources.tables import Tables


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows from stored reports: labels renamed, '3d' and unknown labels dropped, y = class."""
    return tr.training_set(Tables(spark, data_dir).reports)


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.assign_folds(training_set(spark, data_dir)).persist()


def feature_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medians and sorted category codes fitted on all training rows, as 16 doubles per report."""
    train = training_set(spark, data_dir)
    return tr.Encoder.fit(train).transform(train).select("id", "features")


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 4-class forest fitted on all training rows, with each row's probabilities and class."""
    train = written(training_set(spark, data_dir), "labelled")
    enc = tr.Encoder.fit(train)
    encoded = enc.transform(train).persist()
    return tr.predict_forest(tr.fit_forest(encoded), encoded).select("id", "p", "pred")


def stratified_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded stratified 5-fold split with out-of-fold forest predictions."""
    return tr.out_of_fold(_folded(spark, data_dir), tr.forest_fit_predict())


def ordinal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, within-one accuracy and mean absolute class error of out-of-fold forest predictions."""
    return tr.metrics(stratified_cv(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted class counts of out-of-fold forest predictions, all 16 cells."""
    return tr.confusion(stratified_cv(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting the training folds' most frequent class, per fold and overall."""
    folded = _folded(spark, data_dir)
    rows = []
    for i in range(tr.N_FOLDS):
        test = folded.filter(F.col("fold") == i)
        pred = tr.majority_class(folded.filter(F.col("fold") != i))
        rows.append(test.select(F.lit(i).alias("fold"), F.lit(pred).alias("pred"), "y"))
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r)
    hit = (F.col("pred") == F.col("y")).cast("double")
    per_fold = stacked.groupBy("fold", "pred").agg(F.avg(hit).alias("accuracy"))
    overall = stacked.agg(F.avg(hit).alias("accuracy")).select(
        F.lit(None).cast("int").alias("fold"), F.lit(None).cast("int").alias("pred"), "accuracy")
    return per_fold.select(F.col("fold").cast("int"), F.col("pred").cast("int"), "accuracy").unionByName(overall)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated multinomial logistic regression on twelve numeric features."""
    return tr.metrics(tr.out_of_fold(_folded(spark, data_dir), tr.logistic_fit_predict)).select(
        "accuracy", "within_one", "mae")


def boosted_baseline(spark: SparkSession, data_dir: str, settings: boosting.Settings = boosting.Settings()) -> DataFrame:
    """Cross-validated boosted trees on fifteen features, a stronger baseline than the forest."""
    folded = _folded(spark, data_dir)
    encoder = tr.Encoder.fit(folded, tr.BASELINE_NUMERIC, tr.CATEGORICAL_FEATURES)
    predicted = boosting.out_of_fold(encoder.transform(folded, fill=False), tr.N_FOLDS, settings)
    return tr.metrics(predicted).select("accuracy", "within_one", "mae")


def score_label_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation between each stored report's frozen score and its label class."""
    rows = training_set(spark, data_dir).filter(F.col("score").isNotNull()).select("id", "score", "y")
    ranked = tr.average_ranks(tr.average_ranks(rows, "score", "r_score"), "y", "r_y")
    return ranked.agg(F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop("r_score", "r_y"), F.stddev_pop("r_score") * F.stddev_pop("r_y")).alias("rho")).select(
        "n", F.when(F.col("n") >= 2, F.col("rho")).alias("rho"))


def training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct species and rows per class of the training set."""
    t = training_set(spark, data_dir)
    return t.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("species").alias("n_species"),
                 *[F.count_if(F.col("y") == i).alias(f"n_{s}") for i, s in enumerate(tr.SETTINGS.states)])


def permutation_importance(spark: SparkSession, data_dir: str, shuffles: int = 20) -> DataFrame:
    """Mean and deviation of holdout accuracy lost when each feature is shuffled, strongest first.

    The holdout is a seeded stratified quarter.  Every (feature, shuffle) copy
    of the holdout is stacked and scored in one pass; a column is permuted by
    joining two seeded row numberings of the holdout.
    """
    train = written(tr.assign_folds(training_set(spark, data_dir), k=4, seed=tr.SEED + 1), "labelled")
    fit_rows, hold = train.filter(F.col("fold") != 0), train.filter(F.col("fold") == 0)
    enc = tr.Encoder.fit(fit_rows)
    model = tr.fit_forest(enc.transform(fit_rows))
    hold_enc = enc.transform(hold).select("id", "y", "features")
    numbered = tr.numbered(hold_enc).persist()
    base_acc = tr.metrics(tr.predict_forest(model, numbered)).first()["accuracy"]
    grid = [(f, s) for f in range(len(tr.ALL_FEATURES)) for s in range(shuffles)]
    copies = numbered.withColumn("g", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.lit(s).alias("s"))
                                                        for f, s in grid])))
    copies = copies.select("id", "y", "features", "pos", F.col("g.f").alias("f"), F.col("g.s").alias("s"))
    permuted = tr.permute_feature(copies, numbered)
    scored = tr.predict_forest(model, permuted)
    acc = scored.groupBy("f", "s").agg(F.avg((F.col("pred") == F.col("y")).cast("double")).alias("acc"))
    loss = acc.withColumn("loss", F.lit(base_acc) - F.col("acc")).groupBy("f").agg(
        F.avg("loss").alias("mean_loss"), F.stddev_pop("loss").alias("std_loss"))
    names = F.array(*[F.lit(n) for n in tr.ALL_FEATURES])
    kept = loss.filter(F.col("mean_loss") > 0.0005).select(F.element_at(names, F.col("f") + 1).alias("feature"),
                                                            "mean_loss", "std_loss")
    return tr.positions(kept, [F.col("mean_loss").desc(), F.col("feature").asc()])


def forest_tuning(spark: SparkSession, data_dir: str, seeds=(1, 2), depths=(6, 12), leaf_minimums=(1, 5),
                  trees=(30,)) -> DataFrame:
    """Grid over forest depth, leaf minimum and trees; out-of-fold accuracy averaged over seeds, best first.

    Every combination is fitted once per seed and fold.  The defaults are a coarse first
    pass; give longer lists for a full search.
    """
    folded = _folded(spark, data_dir)
    grid = [dict(maxDepth=d, minInstancesPerNode=m, numTrees=n) for d in depths for m in leaf_minimums
            for n in trees]
    found = iter(tr.forest_accuracies(folded, [dict(params, seed=seed) for params in grid for seed in seeds]))
    rows = []
    for params in grid:
        accs = [next(found) for _ in seeds]
        rows.append((params["maxDepth"], params["minInstancesPerNode"], params["numTrees"], len(seeds),
                     sum(accs) / len(accs), min(accs), max(accs)))
    df = spark.createDataFrame(rows, "max_depth int, min_leaf int, n_trees int, n_seeds int, mean_accuracy double, "
                                     "min_accuracy double, max_accuracy double")
    return tr.positions(df, [F.col("mean_accuracy").desc(), F.col("max_depth").asc(), F.col("min_leaf").asc()])


def model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole training job: cross-validated metrics, majority baseline, final forest, export and reload check."""
    folded = _folded(spark, data_dir)
    pred = tr.out_of_fold(folded, tr.forest_fit_predict()).persist()
    m = tr.metrics(pred).first()
    maj = tr.metrics(tr.out_of_fold(folded, tr.majority_fit_predict)).first()["accuracy"]
    stamp = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), "model_training", stamp)
    if out_dir:
        enc = tr.Encoder.fit(folded)
        encoded = enc.transform(folded)
        model = tr.fit_forest(encoded)
        tr.save_model(model, enc, out_dir, {"n_rows": m["n"], "accuracy": m["accuracy"]})
        reloaded = tr.load_model(spark, out_dir)
        before = tr.predict_forest(model, encoded).select("id", F.col("p").alias("p0"))
        after = tr.predict_forest(reloaded[0], reloaded[1].transform(folded)).select("id", "p")
        if before.join(after, "id").filter(F.col("p0") != F.col("p")).count():
            raise RuntimeError("reloaded model scores differ from the fitted model")
    return spark.createDataFrame(
        [(int(m["n"]), float(m["accuracy"]), float(m["within_one"]), float(m["mae"]), float(maj))],
        "n_rows bigint, accuracy double, within_one double, mae double, majority_accuracy double")


def model_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the imported forest with its metadata and return its node table as read back from storage."""
    path = os.path.join(out_dir or _new_folder(spark, "model_export"), "forest")
    registry.save(registry.imported(Tables(spark, data_dir).forest_nodes), path)
    return registry.load(spark, path).nodes


def _new_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), name, f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def _fitted(spark: SparkSession, rows: DataFrame, folder: str) -> registry.ServedModel:
    """A production forest fitted on training rows, in the form in which it is served."""
    encoder = tr.Encoder.fit(rows)
    encoded = written(encoder.transform(rows), "encoded")
    return registry.trained(spark, tr.fit_forest(encoded), encoder, folder, {"n_rows": encoded.count()})


def model_rollout(spark: SparkSession, data_dir: str, split_at="2026-06-06T00:00:00", store_dir: str | None = None) -> DataFrame:
    """Fit a forest on the reports before ``split_at``, compare it with the served one on the rest, and serve the better.

    ``store_dir`` holds the registry of models; the imported forest is the served one until another
    has been published there. The candidate is stored, read back and tested as stored, and served only
    if it names the class of more test rows.
    """
    t = Tables(spark, data_dir)
    rows = written(tr.training_set(t.reports, "labeled_at"), "labelled")
    split_at = F.lit(as_utc(split_at))
    old, new = rows.where(F.col("labeled_at") < split_at), rows.where(F.col("labeled_at") >= split_at)
    store = registry.Registry(spark, store_dir or _new_folder(spark, "models"))
    if store.served_version() is None:
        store.serve(store.add(registry.imported(t.forest_nodes)))
    found = [("served", registry.predictions(store.served(), new))]
    version = None
    if not old.isEmpty():
        version = store.add(_fitted(spark, old, store.folder))
        found.append(("candidate", registry.predictions(registry.load(spark, store.path(version)), new)))
    measures = [(name, *tr.metrics(pred).first()) for name, pred in found]
    if version is None:  # nothing to learn from
        measures.append(("candidate", measures[0][1], None, None, None))
    (_, _, before, *_), (_, _, after, *_) = measures
    better = after is not None and before is not None and after > before
    if better:
        store.serve(version)
    return spark.createDataFrame([(*row, (row[0] == "candidate") == better) for row in measures],
                                 "model string, n long, accuracy double, within_one double, mae double, published boolean")


def retrained_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every current site's score by a forest trained on all reports so far, beside that of the served forest."""
    t, as_of = Tables(spark, data_dir), as_utc(as_of)
    rows = written(tr.training_set(t.reports, "labeled_at").where(F.col("labeled_at") <= F.lit(as_of)), "labelled")
    folder = _new_folder(spark, "retrained")
    path = os.path.join(folder, "model")
    registry.save(_fitted(spark, rows, folder), path)
    sites = sc.site_scores(t.catches, t.species_master, Forest.from_nodes(t.forest_nodes), as_of)
    sites = sites.withColumnsRenamed({"state": "served_state", "score": "served_score"}).drop("p")
    scored = registry.load(spark, path).score(sites.withColumn("top_waterbody", F.col("waterbody")))
    return scored.select(
        "species", "window_key", "waterbody", "n_total", "low_sample", F.when(~F.col("low_sample"), F.col("p")).alias("p"),
        F.when(F.col("low_sample"), "inactive").otherwise(state_name(predicted_class(F.col("p")))).alias("state"),
        F.when(F.col("low_sample"), 0.0).otherwise(expected_score(F.col("p"))).alias("score"), "served_state", "served_score")
