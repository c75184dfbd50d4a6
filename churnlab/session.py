"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution with skew-join
# splitting, UTC wall-clock for month and day grouping.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "churnlab") -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _session_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _session_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        pass
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables that jobs maintain between runs, stream checkpoints and lineage cuts
    live below it, so every executor sees them. A cluster session must name
    one; a local-mode session without one gets a fresh private folder.
    """
    root = _session_checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="churnlab-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job``'s state below the checkpoint root."""
    tail = "/".join(_safe(p) for p in parts)
    base = f"{checkpoint_root(spark)}/churnlab/{_safe(job)}"
    return f"{base}/{tail}" if tail else base


def input_tag(path: str) -> str:
    """Short stable tag of an input path, so state of different inputs never mixes."""
    whole = path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def _safe(part: str) -> str:
    return "".join(c if c.isalnum() or c in "-_=." else "_" for c in part)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``churnlab`` importable by Python workers (for pandas-backed stages).

    Zips the installed package into the shared checkpoint folder once per
    Spark application and registers it with ``addPyFile``. Where that folder
    is not a local path, the package is expected to be installed on the
    executors already.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(local, "churnlab", "pyfiles", app)
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "churnlab.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
