"""Session helpers: a tuned local session for tests and the work folder.

Library code never picks a machine-local folder on its own.  Intermediate
tables and checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``; only :func:`local_session` (tests, examples) sets
one, and only when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "formline") -> SparkSession:
    """A local session with AQE on, UTC time and a scratch checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in _TUNING.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a scratch one only if none is set.

    Meant for local runs and tests; on a cluster ``spark.checkpoint.dir``
    must name a shared folder and is used as given.
    """
    current = checkpoint_dir(spark, required=False)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(scratch)
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The folder that ``DataFrame.checkpoint`` writes to."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return checkpoint_dir(spark)
    if required:
        if spark.sparkContext.master.startswith("local"):
            return ensure_checkpoint_dir(spark)
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running formline jobs")
    return None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one output."""
    root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/formline/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly under ``root`` that a completed write left, in order of names."""
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.listStatus(folder) if status.isDirectory()]
    return sorted(path.toString() for path in found if files.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))
