"""Session-level helpers: where jobs may write their intermediate and output data.

Jobs never invent a machine-local folder on a cluster. They write under the shared
folder that the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session
    runs in local mode, a temporary folder is created and registered as the
    checkpoint folder; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job.

    The folder is not created; writers create it. Each run gets its own path, so no
    run ever has to clear a folder that another run left behind.
    """
    base = shared_dir(spark)
    return f"{base}/tidewater/{name}-{uuid.uuid4().hex[:12]}"
