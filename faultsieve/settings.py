"""Plant-wide and cluster-wide settings, read from the Spark session config rather than passed to each job."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Column counts of the plant's matrices, for inputs with no header to infer them from.
READING_COLUMNS = Setting("spark.faultsieve.readingColumns", 240)
CATEGORY_COLUMNS = Setting("spark.faultsieve.categoryColumns", 900)

# Row limit for broadcast joins. Each row holds only a few numbers, so the default is well under 100 MB.
MAX_BROADCAST_ROWS = Setting("spark.faultsieve.broadcastRows", 500_000)

# Caps the size of each micro-batch regardless of the backlog.
FILES_PER_BATCH = Setting("spark.faultsieve.filesPerBatch", 1000)

# Maximum labelled units in a tree model's training sample. One task holds a booster's entire sample in memory (about
# 60 bytes per stored value), and every executor holds a copy of the model, which for deep trees grows with the sample.
MAX_FIT_ROWS = Setting("spark.faultsieve.fitRows", 250_000)

# A Spark ML fit runs as a long sequence of short jobs, so concurrent fits are needed to keep the executors busy.
# Large fits run with lower concurrency.
MAX_CONCURRENT_FITS = Setting("spark.faultsieve.concurrentFits", 12)
