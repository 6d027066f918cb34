"""Where jobs keep files they write between stages.

Intermediate and output folders live under the shared folder the cluster names in
``spark.checkpoint.dir`` (or a directory set with ``SparkContext.setCheckpointDir``),
so every executor can reach them.  Only a session running with a ``local`` master,
as in tests, gets a private folder created on demand when none is set.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.tablecare.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises on a cluster where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablecare-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "jobs keep intermediate tables and outputs there"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs, the same in every session: the folder set as
    ``spark.tablecare.output.dir``, else one in the configured checkpoint folder.

    Spark gives each session a checkpoint folder of its own inside the configured one;
    outputs lie beside these, so a later session finds them."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark).rstrip("/").rpartition("/")[0] + "/tablecare-output"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/tablecare-scratch/{purpose}-{uuid.uuid4().hex}"


def run_stamp() -> tuple[datetime, str]:
    """The run's start instant (UTC) and a batch id derived from it.

    Runs started at different times get different batch ids."""
    started = datetime.now(timezone.utc)
    return started, "batch-" + started.strftime("%Y%m%dT%H%M%S%fZ")
