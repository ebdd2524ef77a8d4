"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder. Written tables, lakes, stream checkpoints and
reports go below the shared folder the cluster names in ``spark.checkpoint.dir``;
when a session has none, the session's warehouse folder is used instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_DATABASE = "farelake"


def build_session(master: str | None = None, app_name: str = "farelake", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Times are wall-clock values, so the session zone is pinned to UTC; AQE coalesces
    small shuffle partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's outputs below the shared root.

    The application id keeps two applications from writing into each other's
    folders; within one application a rerun reuses and replaces the same folder.
    """
    app_id = spark.conf.get("spark.app.id", "app")
    return "/".join([shared_root(spark), "farelake", app_id, *parts])


def warehouse_database(spark: SparkSession, name: str = DEFAULT_DATABASE) -> str:
    """Make sure the model database exists and return its name.

    A new database is placed below the shared root, so its managed tables live on
    shared storage; an existing database keeps the location it already has.
    """
    if not spark.catalog.databaseExists(name):
        location = work_dir(spark, "warehouse", f"{name}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
