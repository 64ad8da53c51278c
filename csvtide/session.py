"""Session helpers: a shared work folder for staging, checkpoints and stream state.

Jobs that cut lineage, keep stream checkpoints or stage files write under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
points at shared storage; it is read from the session and only filled in
when it is unset (local runs and tests), under the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only if none is configured."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # getCheckpointDir appends a per-application folder; work beside it.
            return current.rstrip("/").rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to one run of one job."""
    return f"{checkpoint_root(spark)}/csvtide/{purpose}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """Short unique tag used to keep the catalog names of separate runs apart."""
    return uuid.uuid4().hex[:8]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from its saved copy in the shared checkpoint folder.

    For small results that a plan reads more than once (a summary joined
    with an aggregate of itself), so the expensive input is read once and
    a lost executor recomputes nothing upstream of the copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
