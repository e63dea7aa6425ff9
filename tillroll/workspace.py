"""Working folders for jobs that write tables, files or stream checkpoints.

Jobs never pick a machine-local temporary folder: they work below the shared
folder that the cluster names in ``spark.checkpoint.dir``, which every
executor can reach and which survives the loss of an executor.  Each run gets
a fresh sub-folder, so reruns never read another run's leftovers.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be named: set ``spark.checkpoint.dir`` (or call
    ``SparkContext.setCheckpointDir``) to a folder on shared storage,
    otherwise this raises.  A local-mode session, where driver and executors
    share one machine, gets a fresh local folder when it names none.
    """
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"
