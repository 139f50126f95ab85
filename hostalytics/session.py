"""Session helpers shared by jobs: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


_LOCAL_FOLDERS: dict[str, str] = {}  # work folder of each local application that has none set


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "hostalytics",
                  driver_memory: str = "8g") -> SparkSession:
    """Create a session with adaptive execution on; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and sink tables.

    Taken from ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a fresh folder under the system temporary directory is created and
    kept for the session; on a cluster the setting is required.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        app = spark.sparkContext.applicationId
        path = _LOCAL_FOLDERS[app] = _LOCAL_FOLDERS.get(app) or tempfile.mkdtemp(prefix="hostalytics-")
    spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def layer_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables and models made from one data folder; every job and every run finds the same one."""
    name = data_dir.rstrip("/")
    return f"{work_dir(spark)}/layers/{name.rsplit('/', 1)[-1]}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
