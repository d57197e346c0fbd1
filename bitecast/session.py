"""Spark session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC time, ANSI off for try-style parsing where
# stated, adaptive execution for skew and partition coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "bitecast",
                  extra: dict | None = None) -> SparkSession:
    """Create a session with the library's settings (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_conf(spark: SparkSession) -> None:
    """Apply the settings the operators rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    A fallback is only used when the session names none, as in local tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def written(df, name: str):
    """Write ``df`` as Parquet to a new path under the checkpoint folder and read it back.

    Later steps, and tasks repeated after an executor is lost, read the files instead of
    computing the rows again.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Send a helper module's code with the tasks that use it.

    Python code running inside tasks (the HTML extractor, the forest fallback)
    is pickled by value, so executors need no installed copy of this package.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def _file_system(spark: SparkSession, path: str):
    """The file system that a path names (local, HDFS, object store), and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file with all of its content at once; fails if it exists.

    The text is written beside it first and then renamed, so no reader sees a part of it.
    """
    fs, target = _file_system(spark, path)
    beside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(beside, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(beside, target):
        fs.delete(beside, False)
        raise FileExistsError(path)


def newest_text(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Name and content of the file with the greatest name in a folder of small files, or None."""
    fs, target = _file_system(spark, folder)
    if not fs.exists(target):
        return None
    names = sorted(str(f.getPath().getName()) for f in fs.listStatus(target))
    names = [name for name in names if not name.startswith(".")]
    return (names[-1], spark.read.text(f"{folder}/{names[-1]}", wholetext=True).first()[0]) if names else None
