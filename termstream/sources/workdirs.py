"""Shared folders for checkpoints, stream sinks and lineage cuts.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir`` (it must be on
storage every executor sees).  Only a session on one machine may leave it out and gets a scratch
folder.  Each run takes a fresh, uniquely named subfolder, so runs never overwrite one another and
nothing outside what a run made is ever removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when a cluster's session names none."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder, and return that folder."""
    root = shared_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh subfolder path for one run of ``job`` (created lazily by whatever writes it)."""
    return f"{shared_root(spark)}/termstream/{job}/{uuid.uuid4().hex}"
