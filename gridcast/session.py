"""Spark session settings and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every gridcast job relies on: UTC dates, adaptive execution with
# skew splitting, and no web UI.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridcast", **conf: str) -> SparkSession:
    """Create or get a session with gridcast's defaults plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session
    with the setting unset gets a fresh private folder of its own, which also
    becomes its RDD checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if id(sc) in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[id(sc)]
    if sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    elif sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="gridcast-")
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running gridcast jobs")
    _LOCAL_ROOTS[id(sc)] = root
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "gridcast", f"{purpose}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = os.path.join(new_work_dir(df.sparkSession, purpose), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``gridcast`` importable by Python workers of a local session.

    Grouped pandas functions are pickled by reference, so workers must import
    the package. On a cluster it is installed on every executor; a local
    session started outside the source tree gets a zipped copy instead.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    import zipfile

    import gridcast

    pkg_dir = os.path.dirname(os.path.abspath(gridcast.__file__))
    parent = os.path.dirname(pkg_dir)
    on_path = {os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p}
    if not sc.master.startswith("local") or parent in on_path or os.path.abspath(os.getcwd()) == parent:
        return
    target = os.path.join(tempfile.mkdtemp(prefix="gridcast-pyfiles-"), "gridcast.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
