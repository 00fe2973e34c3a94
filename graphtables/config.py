"""Session-level settings the jobs rely on: where durable state and outputs go.

Iterative jobs write each round's state as a table under the folder that the
cluster names in ``spark.checkpoint.dir`` so that lineage stays short and a
stopped run can resume.  Output folders of export jobs default to a stable
place under the same root, so a rerun replaces earlier output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "graphtables.work.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable state, read from the session.

    ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``) is
    used as is.  Only a local-mode session without one gets a private folder,
    because there every task runs on this machine; a cluster session without
    a checkpoint folder is an error, since state kept on one machine would be
    lost with it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="graphtables-ckpt-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder every executor can reach; "
        "iterative graph jobs keep their per-round state there."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory and return the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession) -> str:
    """Stable folder for the outputs of export and import jobs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/graphtables-output"


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder for each job and input folder: a rerun replaces or
    resumes its own output and leaves that of other inputs alone."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{digest}"


def fresh_state_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of an iterative job."""
    return f"{checkpoint_root(spark)}/graphtables-state/{name}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is one, else None."""
    plain = _strip_scheme(path)
    if "://" in plain:
        return None
    return plain if os.path.isabs(plain) else None
