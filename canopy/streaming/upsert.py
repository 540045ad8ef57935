"""Latest-version upserts from a stream of source deliveries.

A Structured Streaming file source reads the delivered rows in any order and batching. For the
latest version of each polygon in a micro-batch, ``foreachBatch`` computes the derived rows and appends
them as a change; nothing written before is read or rewritten. Readers take, for each uid, the rows of
its newest version. Once the changes hold half as many rows as the merged table before them, they are
merged into a new one, so over time each row is rewritten a few times only.

A batch that runs again after a failure overwrites its own change, and the stream checkpoint records
which files were processed, so a restart neither loses nor repeats rows. Late rows have no time
limit: an old row is simply not newer than the version known.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators.source import SOURCE_COLUMNS
from canopy.plans.store import has_data, is_dir
from canopy.sources import tables as TB

#: Changes are merged once they hold this share of the rows merged before, and no fewer than this many.
MERGE_SHARE, MERGE_LEAST = 0.5, 1_000_000
#: Bytes of delivered files in a batch when the whole table is streamed. Each batch sends the zones to all
#: tasks again, so the number of batches should follow the bytes delivered and not the number of files.
BATCH_BYTES = 1 << 30
#: Merged tables: the last batch that each one holds, and where it lies.
_MERGES = "epoch bigint, path string"


class LatestVersionStream:
    """Stream the source table into a table of derived rows.

    ``derive`` maps source rows, one per uid, to derived rows that carry ``uid``; it must not depend
    on other uids. ``derived_schema`` has the columns of the derived rows."""

    def __init__(self, spark: SparkSession, source_path: str, state_dir: str,
                 derive: Callable[[DataFrame], DataFrame], derived_schema: str,
                 merge_least: int = MERGE_LEAST):
        self.spark = spark
        self.source_path = source_path
        self.state_dir = state_dir.rstrip("/")
        self.derive = derive
        self.derived_schema = T.StructType.fromDDL(derived_schema)
        self.merge_least = merge_least
        self._values = [f for f in self.derived_schema.fields if f.name != "uid"]
        #: A version without derived rows is kept as a row with a null value, to outrank older ones.
        self._state = T.StructType([T.StructField("uid", T.LongType()), T.StructField("updated_at", T.TimestampType()),
                                    T.StructField("epoch", T.LongType()), T.StructField("value", T.StructType(self._values))])

    def _merged(self) -> tuple[int, DataFrame]:
        """The last merged batch and the table that holds it and all before."""
        path = f"{self.state_dir}/merges"
        last = None
        if has_data(self.spark, path):
            last = self.spark.read.schema(_MERGES).parquet(path).orderBy(F.desc("epoch")).first()
        if last is None:
            return -1, self.spark.createDataFrame([], self._state)
        return last.epoch, self.spark.read.schema(self._state).parquet(last.path)

    def _changes(self, after: int) -> DataFrame:
        path = f"{self.state_dir}/changes"
        if not has_data(self.spark, path):
            return self.spark.createDataFrame([], self._state)
        return self.spark.read.schema(self._state).parquet(path).where(F.col("epoch") > after)

    def _newest(self, merged: DataFrame, changes: DataFrame) -> DataFrame:
        """All rows of each uid's newest version; of a version delivered twice, those of the later batch."""
        version = F.struct("updated_at", "epoch")
        newest = F.max(version).over(Window.partitionBy("uid"))
        return merged.unionByName(changes).withColumn("newest", newest).where(F.col("newest") == version).drop("newest")

    def add_batch(self, batch: DataFrame, epoch_id: int) -> None:
        order = Window.partitionBy("uid").orderBy(F.desc("updated_at"))
        latest = (batch.select(*SOURCE_COLUMNS).withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")
                  .persist())
        try:
            value = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self._values]).alias("value")
            derived = self.derive(latest).select("uid", value)
            (latest.select("uid", "updated_at").join(derived, "uid", "left")
             .write.mode("overwrite").parquet(f"{self.state_dir}/changes/epoch={epoch_id}"))
        finally:
            latest.unpersist()
        self.merge(epoch_id)

    def merge(self, epoch: int) -> None:
        """Merge the changes up to ``epoch`` if they have grown enough."""
        last, merged = self._merged()
        changes = self._changes(last)
        if last >= epoch or changes.count() < max(self.merge_least, MERGE_SHARE * merged.count()):
            return
        path = f"{self.state_dir}/merged/upto-{epoch}"
        self._newest(merged, changes).write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(epoch, path)], _MERGES).coalesce(1).write.mode("append").parquet(f"{self.state_dir}/merges")

    def start(self, checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
              bytes_per_trigger: int | None = None):
        """Start the query. A batch takes ``files_per_trigger`` files, or files of ``bytes_per_trigger``
        together where that is given."""
        limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
        reader = self.spark.readStream.schema(TB.SCHEMAS["yearly_deforestation"]).option(*limit)
        if is_dir(self.spark, self.source_path):
            stream = reader.parquet(self.source_path)
        else:
            # A single delivered file: watch its folder for files of that name.
            parent, name = self.source_path.rstrip("/").rsplit("/", 1)
            stream = reader.option("pathGlobFilter", name).parquet(parent)
        writer = stream.writeStream.foreachBatch(self.add_batch).option(
            "checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def derived(self) -> DataFrame:
        """The derived rows of each polygon's newest version."""
        last, merged = self._merged()
        newest = self._newest(merged, self._changes(last)).where("value is not null")
        return newest.select(*["uid" if f.name == "uid" else F.col(f"value.{f.name}").alias(f.name)
                               for f in self.derived_schema.fields])
