"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that suit the warehouse jobs at any scale: adaptive execution
# re-plans joins from real sizes, coalesces small shuffle partitions and
# splits skewed ones (a single buyer can hold several percent of all orders).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. A
    local session without it gets a fresh private folder, which is also
    registered as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerfold-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for this library's stored tables."""
    return "/".join([checkpoint_root(spark), "ledgerfold", *parts])


def input_tag(folder: str) -> str:
    """A short stable name for an input folder, used to name derived tables."""
    norm = os.path.normpath(folder)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A digest of an input folder's files (names, sizes, modification times).

    A stored result derived from the folder is reused only while this digest
    is unchanged. Spark lists the files, so any file system it reads will do;
    it doesn't open them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    digest = files.agg(F.count("*").alias("n"), F.sum(file).alias("files")).first()
    return hashlib.sha1(f"{folder} {digest.n} {digest.files}".encode()).hexdigest()[:16]


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder for the output of one run of a job."""
    token = hashlib.sha1(os.urandom(16)).hexdigest()[:12]
    return workspace(spark, *parts, f"run-{token}")


def sizing_conf(input_bytes: int, total_cores: int, target_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized to an input: file splits and shuffle partitions of about
    ``target_bytes`` (never fewer than two per core), with adaptive execution
    free to coalesce small partitions and to split any partition four times
    the target, such as those of a buyer holding a large share of the orders."""
    partitions = max(2 * total_cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
