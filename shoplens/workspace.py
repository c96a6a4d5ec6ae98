"""Where jobs put the folders they create: checkpoints, side outputs, staging.

Everything goes under the shared folder named by the session's
``spark.checkpoint.dir``, so that every executor of a cluster sees it and a
lost executor does not lose it. Only a local-mode session without that setting
gets a private temporary folder, which is then registered as its checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local mode if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (not created yet)."""
    return f"{checkpoint_root(spark)}/shoplens/{name}-{uuid.uuid4().hex[:12]}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the complete output of a Spark job; a crashed write leaves no mark."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a shared POSIX path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (pandas UDFs, grouped state, Python data
    sources) need it there. The package is zipped once per application on the
    machine of the Spark driver, and ``addPyFile`` sends it to every executor.
    """
    import shutil
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = tempfile.mkdtemp(prefix="shoplens-package-")
    archive = shutil.make_archive(f"{target}/shoplens", "zip", root_dir=package.parent, base_dir=package.name)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
