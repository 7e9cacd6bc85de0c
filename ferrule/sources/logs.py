"""Log lines tagged with the labels a log shipper attaches.

System logs are files directly in /var/log whose name ends in 'log'. Container
logs are ``/var/lib/docker/containers/<id>/<id>-json.log`` JSON lines, joined
to the container metadata table (small, broadcast after a size check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.keys import broadcast_if_small

SYSTEM_LOG = r"^/var/log/[^/]*log$"
CONTAINER_LOG = r"^/var/lib/docker/containers/([^/]+)/([^/]+)-json\.log$"


def read_log_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(file_path, line) for text log files on any Hadoop file system."""
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def _drop_nulls(m):
    return F.map_filter(m, lambda k, v: v.isNotNull())


def label_logs(lines: DataFrame, containers: DataFrame) -> DataFrame:
    """(file_path, ts, message, labels) for system and known-container log lines.

    Container lines: message is the JSON 'log' value less one trailing newline
    and ts its 'time' cut to microseconds (UTC). Lines of other files or of
    containers missing from ``containers`` give no row.
    """
    path = F.col("file_path")
    system = lines.where(path.rlike(SYSTEM_LOG)).select(
        "file_path",
        F.lit(None).cast("timestamp").alias("ts"),
        F.col("line").alias("message"),
        F.create_map(F.lit("job"), F.lit("varlogs"), F.lit("filename"), path).alias("labels"),
    )
    cid = F.regexp_extract(path, CONTAINER_LOG, 1)
    cont = lines.where(path.rlike(CONTAINER_LOG) & (cid == F.regexp_extract(path, CONTAINER_LOG, 2))).withColumn(
        "_cid", cid
    )
    meta = broadcast_if_small(
        containers.select(
            F.col("container_id").alias("_cid"),
            F.regexp_replace("container_name", "^/", "").alias("_name"),
            "swarm_service_name",
            "swarm_node_id",
            "swarm_task_name",
        )
    )
    doc = F.from_json(F.col("line"), "log string, stream string, time string")
    parsed = cont.join(meta, "_cid").withColumn("_doc", doc)
    time_us = F.regexp_replace(F.col("_doc.time"), r"(\.\d{6})\d+", "$1")
    labels = _drop_nulls(
        F.create_map(
            F.lit("container_name"), F.col("_name"),
            F.lit("swarm_service"), F.col("swarm_service_name"),
            F.lit("node_id"), F.col("swarm_node_id"),
            F.lit("task_name"), F.col("swarm_task_name"),
        )
    )
    containers_out = parsed.select(
        "file_path",
        time_us.try_cast("timestamp").alias("ts"),
        F.regexp_replace(F.col("_doc.log"), r"\n\z", "").alias("message"),
        labels.alias("labels"),
    )
    return system.unionByName(containers_out)
