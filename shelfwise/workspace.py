"""Where jobs keep the tables, models and stream progress they write.

The root is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``), or the folder named by ``shelfwise.output.dir``.
Only a session on a ``local`` master may do without: it gets a fresh folder,
kept for as long as the application runs. Every job writes below
``<root>/shelfwise/<layout version>/<dataset>/<job>`` so reruns replace
their own output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_OUTPUT_CONF = "shelfwise.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    In this order: the session's ``spark.checkpoint.dir``, its
    ``shelfwise.output.dir``, the folder given to ``setCheckpointDir`` (without
    the per-session id that Spark appends), and on a local master a new folder,
    remembered in the session. A cluster with none of these gets an error,
    since a machine-local folder would be invisible to the other machines.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.conf.get(_OUTPUT_CONF, None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(
                f"set {_CHECKPOINT_CONF} or {_OUTPUT_CONF} to a folder that all machines of the cluster share"
            )
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set(_OUTPUT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Bumped whenever the layout of written tables or stream progress changes, so
# a job never resumes from progress written by an incompatible layout.
LAYOUT_VERSION = "v10"


def dataset_tag(spark: SparkSession, dataset: str) -> str:
    """A folder name for one dataset: its last path part, readable, and a
    digest of its full qualified path, so that two datasets never share one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(dataset)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    full = fs.makeQualified(path).toString().rstrip("/")
    name = os.path.basename(full) or "data"
    return f"{name}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"


def job_dir(spark: SparkSession, dataset: str, job: str) -> str:
    """Output folder of one job over one dataset folder."""
    return f"{shared_root(spark)}/shelfwise/{LAYOUT_VERSION}/{dataset_tag(spark, dataset)}/{job}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder in the shared root for an intermediate result of this
    application. Folders below ``_work`` can go once the application ended."""
    return f"{shared_root(spark)}/shelfwise/_work/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared root and read it back: the
    later steps start from files that survive the loss of any executor."""
    spark = df.sparkSession
    target = scratch_dir(spark, label)
    df.write.option("compression", "zstd").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def checksum(df: DataFrame) -> str:
    """A short text that changes when any row of ``df`` does, whatever their order."""
    hashes = F.xxhash64(*df.columns).cast("decimal(20,0)")
    count, total = df.agg(F.count("*"), F.coalesce(F.sum(hashes), F.lit(0))).first()
    return hashlib.sha256(f"{df.schema.simpleString()} {count} {total}".encode()).hexdigest()[:16]


def computed_once(folder: str, inputs: list[DataFrame], compute: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``compute``, stored below ``folder`` under the checksum of its
    inputs: while they stay the same it is read back, and computed anew once
    they change."""
    spark = inputs[0].sparkSession
    target = f"{folder}/{'-'.join(map(checksum, inputs))}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        compute().write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def _package_archive() -> tuple[bytes, str]:
    """This package as zip bytes, and a short digest of its content."""
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    data = buf.getvalue()
    return data, hashlib.sha1(data).hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run NumPy inside tasks refer to functions of this package.
    Once per Spark application the package is zipped into the shared folder
    (through Hadoop's file system API, so any cluster file system works) and
    added with ``addPyFile``, the way a job ships its code to a cluster.
    """
    with _SHIPPING:  # jobs may start in several threads
        sc = spark.sparkContext
        app = sc.applicationId
        if app in _SHIPPED:
            return
        data, digest = _package_archive()
        target = f"{shared_root(spark)}/shelfwise/_code/{digest}/shelfwise.zip"
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if not fs.exists(path):
            out = fs.create(path, True)
            try:
                out.write(bytearray(data))
            finally:
                out.close()
        sc.addPyFile(target)
        _SHIPPED.add(app)
