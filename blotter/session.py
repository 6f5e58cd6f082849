"""Session-level helpers: where jobs keep their stored tables and checkpoints.

Jobs that write (stored tables, layouts, streaming checkpoints) keep their
output under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage on a real cluster.  Only a local-mode session without
that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="blotter-checkpoints-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    else:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def _digest(tables_dir: str) -> str:
    """A name for an input folder; a local one is the same from any working directory."""
    address = tables_dir.rstrip("/") if ":" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(address.encode()).hexdigest()[:12]


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the stored outputs derived from one input folder.

    Outputs of different inputs never collide: the folder name carries a digest
    of the input path.
    """
    digest = _digest(tables_dir)
    return f"{checkpoint_root(spark)}/blotter/{digest}"


def database_name(tables_dir: str, prefix: str = "blotter") -> str:
    """Catalog database that holds the stored tables of one input folder."""
    digest = _digest(tables_dir)
    return f"{prefix}_{digest}"


def fresh_folder(parent: str, name: str) -> str:
    """A new, never used folder name under ``parent`` (for one run's staging)."""
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers (once per application).

    Operators that run Python on executors (Arrow-batched UDFs) call this; it
    zips the installed package on the driver and registers it with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="blotter-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "blotter"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
