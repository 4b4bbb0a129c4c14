"""Session helpers: a tuned SparkSession for local runs and the shared work folder.

Jobs that write (snapshots, reports, checkpoints) place their output under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh temporary folder, as tests and laptops do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfwise") -> SparkSession:
    """A session with adaptive execution on, UTC time, no web UI and unshredded Variant writes."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Split a hot key's join even where that costs another shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Staged response documents are read back once or twice, which does not
        # repay inferring a shredding schema for every Variant write.
        .config("spark.sql.variant.writeShredding.enabled", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-", dir=os.environ.get("TMPDIR", "/tmp")))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, kind: str) -> str:
    """A fresh, never reused folder for one job's output, beside the checkpoints."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return f"{parent}/shelfwise-output/{kind}-{uuid.uuid4().hex[:12]}"
