"""Where jobs keep their state: tables, checkpoints and streaming progress.

Everything a job writes for later runs goes under the shared folder the cluster names
in `spark.checkpoint.dir`, read from the running session. The library never invents a
machine-local folder: a job that needs one fails with a clear message instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "chartprep"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    set_dir = spark.sparkContext.getCheckpointDir()
    if set_dir:
        return set_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder every executor can reach "
        "(for example on the cluster's shared storage) before running this job"
    )


def state_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared folder, for state kept across runs."""
    return "/".join([shared_dir(spark), PACKAGE_FOLDER, *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return state_path(spark, "runs", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the input folder, stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reused by several actions into the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    cache or a local checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(state_path(df.sparkSession, "rdd-checkpoints"))
    return df.checkpoint(eager=True)
