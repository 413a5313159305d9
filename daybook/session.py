"""Where a job may keep its working folders: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

from daybook.sources import fs
from daybook.sources.lake import Lake
from daybook.sources.tables import SalesInputs


# Session setting naming the folder (under the shared folder) that holds the
# lakes; separate namespaces keep independent environments apart.
NAMESPACE_CONF = "spark.daybook.namespace"
# Bumped whenever the lake layout or the meaning of its markers changes, so
# a lake written by an older release is never resumed by a newer one.
LAKE_LAYOUT_VERSION = "13"


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    It is shared by every executor, unlike a machine-local temp folder, so
    written snapshots survive the loss of any executor. Only a session with a
    local master, where all executors are this machine, gets a temp folder
    when none is set.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
        return shared_dir(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def lake_for_inputs(spark: SparkSession, inputs: SalesInputs, name: str = "lake", fmt: str = "csv") -> Lake:
    """A lake under the shared folder, keyed by the inputs' fingerprint.

    Runs over the same input files share one lake (and so resume each
    other's work); changed inputs get a fresh lake.
    """
    key = fs.fingerprint(spark, list(inputs.paths)) if inputs.paths else "adhoc"
    space = spark.conf.get(NAMESPACE_CONF, "daybook")
    return Lake(spark, f"{shared_dir(spark)}/{space}/v{LAKE_LAYOUT_VERSION}/{name}-{key}", fmt=fmt)
