"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: UTC calendar, ANSI arithmetic (overflow and bad
# casts raise), adaptive execution with skew-join splitting and partition
# coalescing.  The web UI stays off.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MIB = 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int, target_partition_mib: int = 128,
                scan_split_mib: int = 256) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of sources on ``total_cores`` cores.

    The initial shuffle partition count gives every reducer about
    ``target_partition_mib`` of input (never fewer than two per core); adaptive
    execution then coalesces small partitions to that size and splits skewed
    ones, so each task's working set fits in executor memory and spills
    rarely.  Scans read ``scan_split_mib`` per task.
    """
    partitions = max(2 * total_cores, -(-input_bytes // (target_partition_mib * MIB)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{scan_split_mib}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mib}m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(master: str | None = None, app_name: str = "martcraft",
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  total_cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    With ``input_bytes`` and ``total_cores`` the partition settings of
    :func:`sizing_conf` are added; ``conf`` overrides everything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing_conf(input_bytes, total_cores) if input_bytes and total_cores else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates, hours and parsed times are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder reliable checkpoints go to.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir`` from
    the session.  Only a local-mode session with neither gets a private
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares")
        configured = tempfile.mkdtemp(prefix="martcraft-checkpoint-")
    sc.setCheckpointDir(configured)
    return configured
