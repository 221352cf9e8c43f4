"""SparkSession setup for the command-line interface."""

from pyspark.sql import SparkSession


def open_session(job_name: str) -> SparkSession:
    """Get or create a session. Master, memory, shuffle partitions and ``spark.checkpoint.dir`` come from the cluster config."""
    return (
        SparkSession.builder.appName(f"faultsieve {job_name}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
