"""Running Structured Streaming jobs over file-backed streams and writing their results.

A stream's source is a folder of Parquet files (a topic dump, a replay or a
landing folder); each trigger picks up new files.  Results are written by
``foreachBatch`` into folders keyed by batch id, so a batch replayed after a
failure overwrites its own output instead of adding to it, and the
checkpoint keeps source offsets and operator state for restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = 1,
    file_glob: str | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the table ``name`` of a data folder (``<data_dir>/<name>.parquet``, a file or a folder)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return folder_stream(spark, path, schema, max_files_per_trigger)
    return folder_stream(spark, data_dir, schema, max_files_per_trigger, file_glob=f"{name}.parquet")


def batch_path(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch={batch_id:012d}"


def snapshot_writer(out: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch's full result to its own batch folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result = batch if transform is None else transform(batch, batch_id)
        result.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return write


def run_stream(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: float | None = None,
) -> StreamingQuery:
    """Run a stream in micro-batches and return its query.

    Without ``every`` it takes in all there is now, then stops.  With it, the
    query keeps running and looks for new input every so many seconds until the
    caller stops it; started again with the same checkpoint, it goes on where it
    was.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": f"{every} seconds"}
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(write_batch).trigger(**trigger).start()
    if every is None:
        query.awaitTermination()
    return query


def _folders(spark: SparkSession, out: str, key: str = "batch") -> list[str]:
    """Names of the folders ``<key>=...`` under ``out``, in order."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(out)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().startswith(f"{key}="))


class CarriedTable:
    """A small table that each micro-batch of a stream hands on to the next.

    A batch reads what the batches before it left and writes its own version, so
    one that is repeated after a failure starts from the same rows and replaces
    what it wrote.  Versions that no repetition can need any more are removed if
    this object wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._written: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """The rows that the last batch before ``batch_id`` left; none at first."""
        this = batch_path(self.folder, batch_id).rsplit("/", 1)[1]
        earlier = [name for name in _folders(self.spark, self.folder) if name < this]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{earlier[-1]}")

    def latest(self) -> DataFrame:
        return self.before(10**12 - 1)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_path(self.folder, batch_id))
        self._written = [b for b in self._written if b != batch_id] + [batch_id]
        while len(self._written) > 2:
            remove_folder(self.spark, batch_path(self.folder, self._written.pop(0)))


class DayTable:
    """A table that a stream adds to, stored by day so that a reader can pick its days.

    Rows name their ``day`` (a number); a batch that is repeated replaces its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(f"{schema}, day int, batch bigint")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("batch", F.lit(batch_id)).write.partitionBy("day", "batch").mode("overwrite")
        rows.option("partitionOverwriteMode", "dynamic").parquet(self.folder)

    def read(self, days: list[int] | None = None) -> DataFrame:
        """The rows of ``days``, or all rows."""
        names = _folders(self.spark, self.folder, "day")
        paths = [f"{self.folder}/{name}" for name in names if days is None or int(name.removeprefix("day=")) in set(days)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame | None:
    """The output of the newest batch written under ``out``, or None before the first batch."""
    batches = _folders(spark, out)
    return spark.read.parquet(f"{out.rstrip('/')}/{batches[-1]}") if batches else None


def all_batches(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """Every batch folder's rows together (for append-style outputs)."""
    if not _folders(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).drop("batch") if schema else spark.read.parquet(out)


def with_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
