"""Where jobs keep the files they write.

Outputs that must survive lost executors (stage tables, streaming checkpoints,
saved models, lineage cuts) live under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}
_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a folder set with ``setCheckpointDir``).
    When neither exists and the master is local, a new temporary folder is made
    and registered as the checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cohortline-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def dataset_tag(path: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for a named job output."""
    return "/".join([checkpoint_root(spark), "cohortline", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the checkpoint root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Tasks that run Python (archive expansion, CSV parsing, key
    normalisation, correlation partials) unpickle functions of this package,
    so workers must be able to import it.  The package is zipped once per
    application and handed to ``SparkContext.addPyFile``, which copies it to
    every executor.  Deployments that install the package on the executors
    need nothing more.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="cohortline-code-"), "cohortline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("cohortline", os.path.relpath(full, pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
