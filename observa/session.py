"""Session settings and the shared storage folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution with skew handling, so that a hot
# municipality or contact key is split at run time, and map-side partial aggregation.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming deduplication keeps one key per line ever seen: keep that state in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "observa", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``. On a cluster one of the
    two must name shared storage. Only a local session with neither gets a fresh folder of its
    own, which is also registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job state")
    root = tempfile.mkdtemp(prefix="observa-")
    sc.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the storage root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(storage_root(spark) + "/checkpoints")


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in the executors' Python workers.

    Jobs that run Python inside tasks (workbook and archive decoding) pickle their task bodies by
    reference to this package. The package folder is zipped once per application into the
    shared storage folder and added with ``addPyFile``; a package already installed on the
    executors simply shadows nothing and costs one small upload.
    """
    import os
    import shutil

    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    parent, name = os.path.split(pkg_dir)
    staging = tempfile.mkdtemp(prefix="observa-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, name), "zip", root_dir=parent, base_dir=name)
    target = f"{storage_root(spark)}/pyfiles/{name}-{uuid.uuid4().hex[:8]}.zip"
    _copy_to(archive, target)
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _copy_to(local_path: str, target: str) -> None:
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(target if "://" in target else "file://" + target)
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with open(local_path, "rb") as src, filesystem.open_output_stream(inner) as out:
        out.write(src.read())
