"""Where jobs keep state: the shared folder named by ``spark.checkpoint.dir``.

Checkpoints, merge tables and streaming progress must survive the loss of any
executor, so they live in the cluster's shared checkpoint folder, never on a
machine-local disk.  Each run takes a fresh sub-folder, so runs never clash and
nothing outside it is ever removed.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir``: state
    written to a machine-local folder would not survive the loss of an
    executor, so the call raises when it is unset.  A local-mode session
    (one machine, where the driver holds every executor) without the setting
    gets a fresh temporary folder, which is then recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster "
                "(for example an object-store or HDFS path)"
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="ridedemand-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ridedemand/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later steps start from these files."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the local filesystem can be listed in tests."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the filesystem Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def data_path(data_dir: str, table: str) -> str:
    """Path of table ``table`` stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file (not a folder) on Spark's filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
