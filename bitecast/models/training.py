"""Training and evaluating activity models on stored human reports.

Stored reports freeze the site's features at the time of each judgement; the
label is the human's activity class.  Encoders are fitted inside each fold so
held-out rows never leak into medians or category codes.
"""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitecast.config import SETTINGS
from bitecast.models import growing
from bitecast.operators.forest import Forest, predicted_class
from bitecast.operators.ranking import global_rank
from bitecast.session import written

NUMERIC_FEATURES = [
    "n_rare", "n_trophy", "n_normal", "n_total", "consistency", "family_consistency",
    "trophy_ratio_max", "trophy_ratio_min", "trophy_ratio_avg",
    "rare_ratio_max", "rare_ratio_min", "rare_ratio_avg", "hours_since_reset",
]
CATEGORICAL_FEATURES = ["species", "window_key", "top_waterbody"]
ALL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# The linear baseline leaves out family_consistency and the categories.
BASELINE_NUMERIC = [c for c in NUMERIC_FEATURES if c != "family_consistency"]

N_FOLDS = 5
SEED = 42


def forest_params(**overrides) -> dict:
    """The production forest: 200 trees, depth 12, leaf minimum 5, 30% of 16 features, entropy.

    ``maxBins`` lets a split fall between any two of the species' codes.
    """
    params = dict(numTrees=200, maxDepth=12, maxBins=256, minInstancesPerNode=5, featureSubsetStrategy="4",
                  impurity="entropy", seed=SEED)
    params.update(overrides)
    return params


def rename_labels(reports: DataFrame) -> DataFrame:
    """Former names of the explore state become 'explore'."""
    return reports.withColumn("label", F.when(F.col("label").isin(*SETTINGS.explore_aliases), F.lit("explore"))
                              .otherwise(F.col("label")))


def training_set(reports: DataFrame, *more: str) -> DataFrame:
    """Reports usable for training: retired '3d' window and unknown labels dropped, label as class 0..3.

    ``more`` names further columns to keep.
    """
    r = rename_labels(reports.dropDuplicates(["id"]))
    classes = F.create_map(*[x for i, s in enumerate(SETTINGS.states) for x in (F.lit(s), F.lit(i))])
    r = r.filter((F.col("window_key") != "3d") & F.col("label").isin(*SETTINGS.states))
    return r.select("id", classes[F.col("label")].cast("int").alias("y"), "species", "window_key", "top_waterbody",
                    *NUMERIC_FEATURES[:-1], "hours_since_reset", "score", *more)


class Encoder:
    """Exact medians for numeric features and sorted ordinal codes for categories (unseen or NULL: -1)."""

    def __init__(self, medians: dict, codes: dict[str, DataFrame], numeric: list[str], categorical: list[str]):
        self.medians = medians
        self.codes = codes
        self.numeric = numeric
        self.categorical = categorical

    @classmethod
    def fit(cls, train: DataFrame, numeric=None, categorical=None) -> "Encoder":
        numeric = NUMERIC_FEATURES if numeric is None else numeric
        categorical = CATEGORICAL_FEATURES if categorical is None else categorical
        row = train.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in numeric]).collect()[0]
        medians = {c: (float(row[c]) if row[c] is not None else 0.0) for c in numeric}
        codes = {}
        for c in categorical:
            values = train.select(F.col(c).alias("value")).filter(F.col("value").isNotNull()).distinct()
            # One row per distinct category value; the vocabulary, not the data, sets its size.
            w = Window.orderBy("value")
            codes[c] = values.withColumn("code", (F.row_number().over(w) - 1).cast("double")).persist()
        return cls(medians, codes, numeric, categorical)

    def transform(self, df: DataFrame, out: str = "features", fill: bool = True) -> DataFrame:
        """Add the feature array; ``fill`` puts medians in place of missing numbers."""
        for c in self.categorical:
            code = self.codes[c].withColumnRenamed("value", c).withColumnRenamed("code", f"_code_{c}")
            df = df.join(code, c, "left")
        values = [F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c] if fill else None)) for c in self.numeric]
        values += [F.coalesce(F.col(f"_code_{c}"), F.lit(-1.0)) for c in self.categorical]
        return df.withColumn(out, F.array(*values)).drop(*[f"_code_{c}" for c in self.categorical])


def assign_folds(train: DataFrame, k: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Seeded stratified folds: rows ordered by class, then hash, take folds 0..k-1 in turn.

    A class is one stretch of that order, so its folds differ by one row at most.
    """
    ranked = global_rank(train, [F.col("y"), F.xxhash64(F.col("id"), F.lit(seed)), F.col("id")], "fold")
    return ranked.withColumn("fold", ((F.col("fold") - 1) % k).cast("int"))


def _vector(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn("fv", array_to_vector(F.col(col)))


class TrainedForest:
    """A fitted forest as a table of nodes."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        self.forest = Forest.from_nodes(nodes)

    @property
    def getNumTrees(self) -> int:
        return self.forest.n_trees


def fit_forest(train: DataFrame, **params) -> TrainedForest:
    return TrainedForest(growing.forest_nodes(train, forest_params(**params)))


def predict_forest(model: TrainedForest, df: DataFrame) -> DataFrame:
    """Add the class probabilities ``p`` and the first most probable class ``pred``."""
    names = [f"_feature{i}" for i in range(len(ALL_FEATURES))]
    wide = df.select("*", *(F.col("features")[i].alias(name) for i, name in enumerate(names)))
    return model.forest.score_arrow(wide, names, "p").drop(*names).withColumn("pred", predicted_class(F.col("p")))


def out_of_fold(folded: DataFrame, fit_predict, k: int = N_FOLDS) -> DataFrame:
    """Union of per-fold predictions; ``fit_predict(train, test)`` returns test rows with ``pred``.

    The folds are fitted concurrently: each fit is a sequence of small Spark
    jobs, and submitting them from parallel threads keeps the cluster busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(i):
        return fit_predict(folded.filter(F.col("fold") != i), folded.filter(F.col("fold") == i))

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(one, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forest_fit_predict(**params):
    def run(train, test):
        enc = Encoder.fit(train)
        model = fit_forest(enc.transform(train), **params)
        return predict_forest(model, enc.transform(test)).select("id", "y", "fold", "pred")
    return run


def forest_accuracies(folded: DataFrame, settings: list[dict], k: int = N_FOLDS) -> list[float]:
    """Out-of-fold accuracy of a forest for each of the ``settings``; a fold is encoded and binned once for all."""
    from concurrent.futures import ThreadPoolExecutor

    def one(i):
        train = folded.filter(F.col("fold") != i)
        enc = Encoder.fit(train)
        fit = growing.grower(enc.transform(train), forest_params()["maxBins"])
        held = written(enc.transform(folded.filter(F.col("fold") == i)), "held")
        right = F.count_if(F.col("pred") == F.col("y"))
        return [predict_forest(TrainedForest(fit(forest_params(**chosen))), held).agg(right, F.count("y")).first()
                for chosen in settings]

    with ThreadPoolExecutor(max_workers=k) as pool:
        folds = list(pool.map(one, range(k)))
    return [sum(right for right, _ in found) / sum(n for _, n in found) for found in zip(*folds)]


def logistic_fit_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    """Median impute, standardise, multinomial logistic regression (L2 strength 1 on the summed loss)."""
    enc = Encoder.fit(train, BASELINE_NUMERIC, [])
    tr_rows = _vector(enc.transform(train)).persist()
    scaler = StandardScaler(inputCol="fv", outputCol="sv", withMean=True, withStd=True).fit(tr_rows)
    n = tr_rows.count()
    lr = LogisticRegression(featuresCol="sv", labelCol="y", family="multinomial", maxIter=100, tol=1e-6,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
    model = lr.fit(scaler.transform(tr_rows).persist())
    scored = model.transform(scaler.transform(_vector(enc.transform(test))))
    return scored.select("id", "y", "fold", F.col("prediction").cast("int").alias("pred"))


def majority_class(train: DataFrame) -> int:
    """Most frequent class of the training rows (ties: the smaller class)."""
    top = train.groupBy("y").count().orderBy(F.col("count").desc(), F.col("y").asc()).first()
    return int(top["y"])


def majority_fit_predict(train: DataFrame, test: DataFrame) -> DataFrame:
    return test.select("id", "y", "fold", F.lit(majority_class(train)).alias("pred"))


def metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, within-one-class accuracy and mean absolute class error."""
    err = F.abs(F.col("pred") - F.col("y"))
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg((err == 0).cast("double")).alias("accuracy"),
                    F.avg((err <= 1).cast("double")).alias("within_one"), F.avg(err.cast("double")).alias("mae"))


def confusion(pred: DataFrame) -> DataFrame:
    """4 x 4 counts of actual by predicted class, zeros included."""
    classes = pred.sparkSession.range(len(SETTINGS.states)).select(F.col("id").cast("int").alias("c"))
    grid = classes.select(F.col("c").alias("actual"),
                          F.explode(F.array(*[F.lit(i) for i in range(len(SETTINGS.states))])).alias("predicted"))
    counts = pred.groupBy(F.col("y").alias("actual"), F.col("pred").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Average ranks (ties share the mean position), from value counts and a running total."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    # One row per distinct value; a running sum over the value order gives ranks.
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    ranks = ranks.select(col, ((F.col("_before") * 2 + F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranks, col, "left")


def numbered(df: DataFrame) -> DataFrame:
    """Positions 1..n in id order, without funnelling the rows through one task."""
    return global_rank(df, [F.col("id").asc()], "pos")


def permute_feature(copies: DataFrame, numbered_rows: DataFrame) -> DataFrame:
    """Replace feature ``f`` of each copy with the value of the row at a seeded permuted position.

    All copies have the same number of rows, so one ranking over all of them numbers each.
    """
    rows = numbered_rows.count()
    order = [F.col("f"), F.col("s"), F.xxhash64(F.col("id"), F.col("f"), F.col("s")), F.col("id")]
    shuffled = global_rank(copies, order, "perm_pos").withColumn("perm_pos", (F.col("perm_pos") - 1) % max(rows, 1) + 1)
    donors = numbered_rows.select(F.col("pos").alias("perm_pos"), F.col("features").alias("donor"))
    joined = shuffled.join(donors, "perm_pos", "inner")
    swapped = F.transform("features", lambda x, i: F.when(i == F.col("f"), F.col("donor")[F.col("f")]).otherwise(x))
    return joined.select("id", "y", "f", "s", swapped.alias("features"))


def positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    return global_rank(df, order, name)


def write_json(spark, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def read_json(spark, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def save_model(model, enc: Encoder, path: str, meta: dict) -> None:
    """Nodes of the trees, medians, category codes and training metadata under ``path``."""
    spark = _session_of(enc)
    model.nodes.write.mode("overwrite").parquet(os.path.join(path, "forest"))
    for c, codes in enc.codes.items():
        codes.write.mode("overwrite").parquet(os.path.join(path, "codes", c))
    write_json(spark, {**meta, "numeric": enc.numeric, "categorical": enc.categorical, "medians": enc.medians},
                os.path.join(path, "metadata"))


def load_model(spark, path: str):
    """The saved forest and its encoder."""
    meta = read_json(spark, os.path.join(path, "metadata"))
    codes = {c: spark.read.parquet(os.path.join(path, "codes", c)) for c in meta["categorical"]}
    enc = Encoder(meta["medians"], codes, meta["numeric"], meta["categorical"])
    return TrainedForest(spark.read.parquet(os.path.join(path, "forest"))), enc


def _session_of(enc: Encoder):
    for codes in enc.codes.values():
        return codes.sparkSession
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()
