"""Where jobs write their own outputs (CSV folders, labelled tables, models).

Outputs live under the shared folder the session names in
``spark.checkpoint.dir``; that folder must be visible to every executor.
Only for a local-mode session without that setting do we fall back to a
fresh scratch folder, so tests and notebooks still work.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (created locally if unset)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="creditlens-")
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() usable: point the context at the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/creditlens/rdd-checkpoints")


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable output location for a job run over ``data_dir``.

    The input folder is hashed into the path so runs over different inputs
    never overwrite each other, while a re-run over the same input replaces
    its previous output.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "creditlens", tag, *parts])


def settled(df: DataFrame) -> DataFrame:
    """``df`` with its rows kept in the shared folder, so it survives the next run replacing its source."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later uses read the table instead of repeating the work, and a lost executor costs only
    the tasks it was running.
    """
    path = f"{shared_dir(df.sparkSession)}/creditlens/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over all cores, for steps that work long on few rows.

    Spark reads a small table as one partition, on which a fit would keep a single core busy.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A fresh folder for one run's output under ``output_path``.

    A job that writes a table and hands back a DataFrame reading it must not
    overwrite files an earlier, still-lazy DataFrame reads; every call writes
    its own ``run-<time>-<id>`` folder instead.  Earlier runs are left as
    they are.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return "/".join([output_path(spark, data_dir, *parts), f"run-{stamp}-{uuid.uuid4().hex[:8]}"])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
