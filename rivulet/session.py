"""Session settings and scratch locations shared by the jobs.

Jobs never pick a machine-local temporary folder: anything they materialize
(streaming checkpoints, sink folders, lineage cuts) goes below the shared
folder named by ``spark.checkpoint.dir``, which the cluster sets.
"""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCAN_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZE = "16m"
SHUFFLE_PARTITIONS = 200  # with more, tasks keep the rows that they write in memory
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session.

    On a cluster the setting is required.  A local-mode session (one machine,
    as in development) without it gets a fresh temporary folder, recorded in
    the session so every later job uses the same one.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set(CHECKPOINT_CONF, value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


def limit_task_size(spark: SparkSession) -> None:
    """Tasks read at most ``TASK_SIZE`` (compressed) of a file, and adaptive
    execution joins shuffled data into tasks of that size, unless the session
    sets other sizes.

    By default there are as many tasks as cores, until each reads 128 MB of a
    file or has 64 MB of shuffled data.  Those hold millions of short rows, and
    sorts and aggregates, which also run before a shuffle, need ten to thirty
    times that in memory.  Partitions can be joined but not split before an
    aggregate, so shuffles start with ``SHUFFLE_PARTITIONS`` or more.
    """
    for conf in (SCAN_SIZE_CONF, TASK_SIZE_CONF):
        if not spark.conf.get(conf, None):
            spark.conf.set(conf, TASK_SIZE)
    if not spark.conf.get(PARTITIONS_CONF, None):
        own = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(PARTITIONS_CONF, max(own, SHUFFLE_PARTITIONS))


def tune(spark: SparkSession) -> None:
    """Runtime settings every job relies on.

    * UTC session zone, so hour buckets and rendered timestamps never depend on
      the machine's zone (all time-text parsing uses an explicit offset anyway).
    * Adaptive execution with skew-join splitting and partition coalescing.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    limit_task_size(spark)
    # keyed stream state (copy removal, temporal joins, running counts) can
    # outgrow executor memory; RocksDB keeps it off-heap and spills to disk
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    ship_package(spark)


def prepare_streaming(spark: SparkSession) -> None:
    """What every streaming job needs before it starts: the package on the
    Python workers, tasks of bounded size, and the RocksDB state store unless one
    is configured."""
    ship_package(spark)
    limit_task_size(spark)
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers.

    Jobs with Python stages (stateful stream processors, pandas functions)
    pickle functions that import ``rivulet`` on the executors.  A zip of the
    package is written below the checkpoint root (any Hadoop file system) and
    added with ``addPyFile``, once per application.  Python functions capture
    the added files when they are defined, so every builder of a Python stage
    calls this first.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(root, n)
                    zf.write(full, os.path.join("rivulet", os.path.relpath(full, pkg_dir)))
    target = scratch_path(spark, "pyfiles") + "/rivulet.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
