"""Keep each key's final create outcome current while responses stream in.

Responses land as files in a folder, in any order, possibly twice, and up
to weeks late.  A Structured Streaming query reads the folder and, per
micro-batch:

1. drops responses already seen (a response is identified by a fingerprint
   of all its columns) and appends the new ones to a history table;
2. recomputes the final outcomes from that history, with the same rule as
   the batch job (:func:`carryover.operators.responses.final_outcomes`);
3. replaces those outcomes in the outcome table.

History and outcomes are split into buckets by a hash of the key, and a
micro-batch reads and writes only the buckets that its keys belong to.  A
small table of each batch says which batch wrote each bucket last.

Every write of batch ``b`` goes to a location named by ``b``, and a write
that already completed is skipped, so when Spark replays the last batch
after a restart from its checkpoint nothing is counted twice.  Late rows are
never dropped: there is no watermark, because an outcome can change
whenever a response for its key arrives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import JSON_EXACT
from ..operators.responses import KEY, final_outcomes
from ..workspace import saved

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("object", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("key_value", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)


def fingerprint(df: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in RESPONSE_SCHEMA.fieldNames()]
    fp = F.sha2(F.to_json(F.struct(*cols), JSON_EXACT), 256)
    return df.select(*cols, fp.alias("_fp"))


class OutcomeTable:
    """History of distinct responses and the current outcome per key, in a workspace.

    ``buckets`` is fixed for the life of the table.
    """

    def __init__(self, ws, name: str = "response_outcomes", buckets: int = 64):
        self.ws = ws
        self.name = name
        self.buckets = buckets

    def _batches(self, kind: str) -> list[str]:
        """Names of the complete tables of one kind, in batch order."""
        base = f"{self.name}/{kind}"
        names = [f"{base}/{d}" for d in sorted(self.ws.fs.list_dirs(self.ws.table_dir(base)))]
        return [n for n in names if self.ws.has_table(n)]

    def _written_by(self) -> dict[int, int]:
        """The batch that last wrote each bucket."""
        done = self._batches("done")
        return {r["bucket"]: r["batch"] for r in self.ws.table(done[-1]).collect()} if done else {}

    def history(self) -> DataFrame | None:
        """Every distinct response so far, with its bucket and fingerprint."""
        paths = [self.ws.latest_path(n) for n in self._batches("history")]
        parts = [self.ws.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def current(self) -> DataFrame:
        """The outcome table as of the last completed micro-batch."""
        paths = [
            f"{self.ws.latest_path(f'{self.name}/outcomes/{batch:012d}')}/_bucket={bucket}"
            for bucket, batch in self._written_by().items()
        ]
        if not paths:
            return self.ws.spark.createDataFrame([], final_outcomes_schema())
        return self.ws.spark.read.schema(final_outcomes_schema()).parquet(*paths)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        ws = self.ws
        done, part, outcomes = (f"{self.name}/{kind}/{batch_id:012d}" for kind in ("done", "history", "outcomes"))
        if ws.has_table(done):
            return
        bucket = F.pmod(F.xxhash64(*KEY), F.lit(self.buckets)).cast("int")
        if not ws.has_table(part):
            fresh = saved(fingerprint(batch).dropDuplicates(["_fp"]).withColumn("_bucket", bucket))
            seen = self.history()
            if seen is not None:
                own = [r[0] for r in fresh.select("_bucket").distinct().collect()]
                fresh = fresh.join(seen.filter(F.col("_bucket").isin(own)).select("_fp"), "_fp", "left_anti")
            # Sorted by bucket, so that readers skip the parts of files that hold others.
            ws.write_version(part, fresh.repartition("_bucket").sortWithinPartitions("_bucket"), step="response_history")
        written_by = self._written_by()
        touched = [r[0] for r in ws.table(part).select("_bucket").distinct().collect()]
        if touched:
            history = self.history().filter(F.col("_bucket").isin(touched)).drop("_fp", "_bucket")
            renewed = final_outcomes(history).withColumn("_bucket", bucket).repartition("_bucket")
            ws.write_version(outcomes, renewed, step="response_outcomes", partition_by=("_bucket",))
        written_by |= dict.fromkeys(touched, batch_id)
        state = ws.spark.createDataFrame(list(written_by.items()), "bucket int, batch bigint")
        ws.write_version(done, state, step="stream_batch")


def final_outcomes_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("object", T.StringType()),
            T.StructField("source_table", T.StringType()),
            T.StructField("key_value", T.StringType()),
            T.StructField("success", T.BooleanType()),
            T.StructField("id", T.StringType()),
            T.StructField("errors", T.ArrayType(T.StringType())),
            T.StructField("attempts", T.LongType()),
            T.StructField("last_sent_at", T.TimestampNTZType()),
        ]
    )


def start_outcome_stream(
    spark: SparkSession,
    landing: str,
    table: OutcomeTable,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming query that keeps ``table`` current; returns it.

    With ``available_now`` the query takes every file present, in
    micro-batches of ``files_per_trigger`` files, then stops.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(table.apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
