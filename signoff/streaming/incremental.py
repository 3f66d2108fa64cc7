"""Keeping a written result current while its inputs arrive as streams.

Every audit result here is keyed by something a single input row
determines (the request key, or the notice hour). Rows of each input are
hashed by that key into a fixed number of buckets, and the written result
is partitioned by the same buckets. Each micro-batch of an input stream:

1. appends its rows to that input's store, partitioned by (bucket, batch),
   replacing the (bucket, batch) partitions of a retried batch, so a replay
   after a failure never doubles rows;
2. finds the buckets it touched;
3. recomputes the result for those buckets only, from everything stored so
   far, with the same batch job that computes the result from whole tables;
4. swaps those buckets into the written result (dynamic partition
   overwrite), each bucket carrying a marker row so that a bucket whose
   result became empty is emptied too.

Because a bucket's result is always recomputed from all rows seen, arrival
order does not matter: late, out-of-order and repeated rows give the same
final table as the batch job over the complete tables. Exactly-once input
comes from the file source's checkpoint, so a restarted run resumes without
losing or repeating files. Refreshes are serialised, so several input
streams can feed one result.

The cost of a micro-batch grows with the buckets it touches, not with the
whole history; a directory change, which can move any request, refreshes
the buckets of the affected authors' requests.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signoff.session import checkpoint_root, file_system
from signoff.sources.ingest import stream_files
from signoff.sources.tables import SCHEMAS

BUCKET = "_bucket"
BATCH = "_batch"
MARKER = "_marker"


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class StreamInput:
    """One input table of an incremental result.

    ``key`` maps the table's rows to the result key (for bucketing). Tables
    without such a key (the directory) leave it None: they are stored whole,
    and ``affected`` names the result buckets a batch of their rows touches.
    """

    name: str
    source: str
    key: Callable[[DataFrame], Column] | None = None
    affected: Callable[[DataFrame, Mapping[str, DataFrame], int], DataFrame] | None = None
    max_files_per_trigger: int | None = None


@dataclass
class IncrementalResult:
    """A written result kept current from several input streams."""

    spark: SparkSession
    root: str
    inputs: list[StreamInput]
    compute: Callable[[Mapping[str, DataFrame]], DataFrame]
    result_key: Callable[[DataFrame], Column]
    buckets: int = 32
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @property
    def output(self) -> str:
        return os.path.join(self.root, "result")

    def _store(self, name: str) -> str:
        return os.path.join(self.root, "inputs", name)

    def stored(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Rows of input ``name`` received so far (optionally only some buckets), in its fixed schema."""
        cols = SCHEMAS[name].fieldNames()
        df = _read_if_present(self.spark, self._store(name))
        if df is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        if buckets is not None:
            df = df.filter(F.col(BUCKET).isin(buckets))
        return df.select(*cols)

    def _tables(self, buckets: list[int]) -> dict[str, DataFrame]:
        return {i.name: self.stored(i.name, buckets if i.key is not None else None) for i in self.inputs}

    def _refresh(self, buckets: list[int]) -> None:
        if not buckets:
            return
        result = self.compute(self._tables(buckets))
        cols = result.columns
        keyed = result.withColumn(BUCKET, bucket_of(self.result_key(result), self.buckets)).filter(
            F.col(BUCKET).isin(buckets)
        )
        markers = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
        for c in cols:
            markers = markers.withColumn(c, F.lit(None).cast(result.schema[c].dataType))
        out = keyed.withColumn(MARKER, F.lit(False)).unionByName(markers.withColumn(MARKER, F.lit(True)))
        # Materialise before writing: the new buckets are computed from the stores, never from the output itself.
        out = out.checkpoint()
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.output)
        )

    def _handle(self, spec: StreamInput) -> Callable[[DataFrame, int], None]:
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            with self._lock:
                if spec.key is not None:
                    tagged = batch.withColumn(BUCKET, bucket_of(spec.key(batch), self.buckets))
                else:
                    tagged = batch.withColumn(BUCKET, F.lit(0))
                tagged = tagged.withColumn(BATCH, F.lit(batch_id)).checkpoint()
                (
                    tagged.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(BUCKET, BATCH)
                    .parquet(self._store(spec.name))
                )
                if spec.key is not None:
                    touched = tagged.select(BUCKET).distinct()
                else:
                    touched = spec.affected(tagged, {i.name: self.stored(i.name) for i in self.inputs}, self.buckets)
                # At most `buckets` small integers reach the driver.
                self._refresh(sorted(r[0] for r in touched.collect()))

        return on_batch

    def run_available(self) -> None:
        """Process every input file present now, one stream per input, then stop."""
        checkpoint_root(self.spark)
        for spec in self.inputs:
            stream = stream_files(self.spark, spec.source, spec.name, spec.max_files_per_trigger)
            query = (
                stream.writeStream.foreachBatch(self._handle(spec))
                .option("checkpointLocation", os.path.join(self.root, "checkpoints", spec.name))
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()

    def start(self, processing_time: str = "1 minute") -> list:
        """Run every input stream continuously; returns the running queries."""
        checkpoint_root(self.spark)
        queries = []
        for spec in self.inputs:
            stream = stream_files(self.spark, spec.source, spec.name, spec.max_files_per_trigger)
            queries.append(
                stream.writeStream.foreachBatch(self._handle(spec))
                .option("checkpointLocation", os.path.join(self.root, "checkpoints", spec.name))
                .trigger(processingTime=processing_time)
                .start()
            )
        return queries

    def current(self, columns: list[str]) -> DataFrame:
        """The written result as it stands."""
        df = _read_if_present(self.spark, self.output)
        if df is None:
            return self.compute(self._tables([])).limit(0).select(*columns)
        return df.filter(~F.col(MARKER)).select(*columns)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    # Only a missing store is empty; a damaged one must fail, or its result would be emptied.
    fs, full = file_system(spark, path)
    return spark.read.parquet(path) if fs.exists(full) else None


def directory_affected(tagged_workers: DataFrame, stored: Mapping[str, DataFrame], buckets: int) -> DataFrame:
    """Result buckets touched by new directory records.

    A record changes the manager fields of requests whose author has its
    account, and of requests whose author is managed by it.
    """
    workers = stored["workers"]
    requests = stored["pull_requests"]
    new_ids = tagged_workers.select(F.col("worker_id").alias("_id"))
    managed = workers.join(new_ids, workers["manager_worker_id"] == new_ids["_id"], "left_semi").select("account")
    accounts = tagged_workers.select("account").unionByName(managed).filter(F.col("account").isNotNull()).select(
        F.upper("account").alias("_acct")
    ).distinct()
    hit = requests.join(accounts, F.upper(requests["author_id"]) == accounts["_acct"], "left_semi")
    return hit.select(bucket_of(F.col("pr_id"), buckets).alias(BUCKET)).distinct()
