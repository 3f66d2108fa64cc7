"""Session settings the audit jobs rely on, and where jobs keep their files.

Jobs never invent a machine-local folder. Intermediate checkpoints go to the
folder the session names in ``spark.checkpoint.dir`` (shared storage on a
cluster); written outputs go to a location the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that keep results independent of the cluster's defaults.
RECOMMENDED_CONF: dict[str, str] = {
    # Zoneless timestamps are formatted as stored; keep any zone handling neutral.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones,
    # and switch a sort-merge join to broadcast once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Replacing one partition of an output table keeps the others.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "signoff", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir``. When the session names none, checkpoints
    go under the session's warehouse folder, the other shared location a
    session names; a reliable checkpoint needs storage every executor reaches.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/signoff/checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs when the caller gives none.

    The ``signoff`` area of the session's checkpoint folder, or of its
    warehouse folder when no checkpoint folder is named. Both are settings of
    the session, pointing at storage the whole cluster shares.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    root = conf or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/signoff"


def file_system(spark: SparkSession, path: str):
    """(Hadoop file system of ``path``, its qualified Hadoop path): any store Spark reads, not just local disks."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to the file ``path`` in one step: readers see the old content or the new one."""
    fs, target = file_system(spark, path)
    fs.mkdirs(target.getParent())
    _, new = file_system(spark, f"{target.getParent()}/_new-{uuid.uuid4().hex}")
    out = fs.create(new, True)
    out.write(bytearray(text.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(new, target, overwrite)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, the same from every working directory for a URI or absolute path."""
    return file_system(spark, path)[1].toString()


def stable_name(*parts: str) -> str:
    """A short, stable folder name for a job's output, derived from its inputs."""
    import hashlib

    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
