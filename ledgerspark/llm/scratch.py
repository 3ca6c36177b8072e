"""Intermediate tables on storage that every executor reaches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.session import scratch_path


class Scratch:
    """Tables one run writes under the shared checkpoint folder.

    ``keep`` writes a DataFrame and returns it as read back, which cuts its
    lineage: a lost executor costs a read, not a recomputation. ``drop`` deletes
    a table that this run wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, scratch_path(spark, name), {}
        self.count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{self.count}-{name}"
        self.count += 1
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[name] = path
        return out

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
