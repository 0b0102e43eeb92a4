"""Where jobs keep the tables and checkpoints they write.

On a cluster, `spark.checkpoint.dir` names a shared folder every executor
can reach; jobs read it from the session and keep their tables and
lineage-cutting checkpoints below it.  Only when the session names none
(a local test session, say) does a job set one of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for `checkpoint()`."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="featuremill-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (not for clusters)", local)
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/featuremill/{name}-{new_run_id()}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set one SQL setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
