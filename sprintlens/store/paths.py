"""Where jobs keep their outputs and checkpoints.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it is read from the session, never invented here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a fixed folder under its warehouse directory (the
    shared table storage of a cluster) is used, the same on every call and in every run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_sprintlens_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_tag(base_dir: str) -> str:
    """A short stable tag for an input folder, so reruns on it land in the same place."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


# Version of the saved-output layout; a layout change gets fresh default folders.
STORE_LAYOUT = "layout3"


def default_location(spark: SparkSession, job: str, base_dir: str) -> str:
    """Output folder of ``job`` for the uploads under ``base_dir``, inside the checkpoint folder."""
    return f"{checkpoint_root(spark)}/sprintlens/{STORE_LAYOUT}/{job}/{input_tag(base_dir)}"
