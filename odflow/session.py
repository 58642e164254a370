"""Session-level settings the jobs share: the shared work folder and the Python workers.

Joins with dimension tables (crosswalk, reference points, the official district list) carry no
broadcast hint. Spark broadcasts a join side only when its planned size, bounded from the stored
file sizes, is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the measured size at run time; beyond it the join stays a shuffle join. This needs no extra job
to measure a dimension before each query.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or hand a written table to a later step put it here, so that it
    survives the loss of any executor. On a local master with no folder configured, a fresh one
    is made and registered; on a cluster the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="odflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def session_with_partitions(spark: SparkSession, partitions: int) -> SparkSession:
    """A session on the same cluster with the same settings, but so many partitions per shuffle.

    Queries that run in ``spark`` meanwhile keep their own number.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value and (spark.conf.isModifiable(key) or not key.startswith("spark.")):
            own.conf.set(key, value)
    own.conf.set("spark.sql.shuffle.partitions", partitions)
    return own


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work root for one run of a job that writes datasets."""
    return f"{work_root(spark)}/odflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the work root and read back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Operators that run Python in tasks (geometry coding and simplification) need ``odflow`` on
    the workers. On a cluster it is installed on the executors like any dependency; on a local
    master started from a notebook or script, a zip of the package is added to the session once.
    """
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    if str(pkg.parent) in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        _SHIPPED.add(sc.applicationId)
        return
    target = Path(tempfile.mkdtemp(prefix="odflow-pyfiles-")) / "odflow.zip"
    with zipfile.ZipFile(target, "w") as zf:
        for path in pkg.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path("odflow") / path.relative_to(pkg))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
