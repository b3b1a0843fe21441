"""Streaming jobs over arriving raw lines.

* :func:`start_cluster_sizes`, :func:`start_stage_counts` and
  :func:`start_member_counts` keep running aggregates in checkpointed state
  and overwrite a small result table after every batch (complete output
  mode); their state holds one row per cluster, one row in total, and one
  row per maker of the cluster.
* :func:`start_assignments` appends every valid line's nearest centre, and
  quarantines invalid lines, one output folder per batch id.
* :func:`start_ingest` appends each batch to the delivery log of
  :mod:`fleetseg.plans.ingest_jobs`; the typed table is the latest delivery
  per key over the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetseg import layout as L
from fleetseg.operators.clustering import assign, nearest
from fleetseg.operators.lines import assess_lines, rejected_lines, valid_points
from fleetseg.operators.reports import ranking_order, stage_count_columns, top_n
from fleetseg.plans.ingest_jobs import DELIVERY_COLUMNS, DeliveryLog
from fleetseg.plans.inputs import POINT_COLUMNS
from fleetseg.sources.models import ClusterModel

LINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no INT, ingested_at TIMESTAMP, line STRING"


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files below ``source``; a batch takes all new files unless limited."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(source)


def _overwrite_to(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.queryName(name).start()


def _valid_assigned(stream: DataFrame, model: ClusterModel) -> DataFrame:
    return assign(valid_points(assess_lines(stream, columns=POINT_COLUMNS)), model)


def start_cluster_sizes(stream: DataFrame, model: ClusterModel, checkpoint: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running count of valid lines per nearest cluster."""
    counts = _valid_assigned(stream, model).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return _start(counts, "complete", _overwrite_to(out), checkpoint, "cluster_sizes", available_now)


def read_cluster_sizes(spark: SparkSession, out: str, model: ClusterModel) -> DataFrame:
    """Per cluster of the model its running size, 0 for clusters without lines."""
    counts = spark.read.parquet(out)
    centres = model.centre_frame(spark).select("cluster")
    return (F.broadcast(centres).join(counts, "cluster", "left")
            .select(F.col("cluster").cast("int"), F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))


def start_stage_counts(stream: DataFrame, model: ClusterModel, cluster: int, checkpoint: str, out: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running stage counts (raw, well-formed, kept, invalid, valid, fallback, members)."""
    assessed = assess_lines(stream, columns=["n_fields", "outcome", "standard", "score", "is_fallback"])
    member = F.coalesce(nearest(model).getField("cluster") == F.lit(cluster), F.lit(False))
    cols = stage_count_columns(F.col("outcome"), F.coalesce(F.col("is_fallback"), F.lit(False)),
                               member, F.col("n_fields"), L.WIDTH)
    return _start(assessed.agg(*cols), "complete", _overwrite_to(out), checkpoint, "stage_counts", available_now)


def start_member_counts(stream: DataFrame, model: ClusterModel, cluster: int, checkpoint: str, out: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running count of member lines of ``cluster`` per maker."""
    members = _valid_assigned(stream, model).where(F.col("cluster") == F.lit(cluster))
    counts = members.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("vehicle_count"))
    return _start(counts, "complete", _overwrite_to(out), checkpoint, "member_counts", available_now)


def read_top_members(spark: SparkSession, out: str, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """The top ``n`` makers from the running member counts."""
    return top_n(spark.read.parquet(out), n, ranking_order()).select("rank", "manufacturer", "vehicle_count")


ASSIGNED_COLUMNS = ("line_id", "manufacturer", "standard", "score", "cluster", "sq_distance")


def start_assignments(stream: DataFrame, model: ClusterModel, checkpoint: str, out: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append each valid line's point and nearest centre; quarantine invalid lines.

    Both outputs of batch ``b`` go to ``.../batch_id=b``, rewritten whole if
    the batch is replayed, so every line appears exactly once.
    """
    columns = [*DELIVERY_COLUMNS, "outcome", "reject_reason", "manufacturer", "standard", "score", "is_fallback"]

    def write(batch: DataFrame, batch_id: int) -> None:
        assessed = assess_lines(batch, columns=columns).persist()
        try:
            (assign(valid_points(assessed), model).select(*ASSIGNED_COLUMNS)
             .write.mode("overwrite").parquet(f"{out}/assigned/batch_id={batch_id}"))
            (rejected_lines(assessed).select("line_id", "source_file", "line_no",
                                             F.col("reject_reason").alias("reason"), "line")
             .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}"))
        finally:
            assessed.unpersist()

    return _start(stream, "append", write, checkpoint, "assignments", available_now)


def start_ingest(stream: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every batch of lines to the delivery log (committed per batch id)."""
    log = DeliveryLog(stream.sparkSession, log_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(f"{batch_id:08d}", batch)

    return _start(stream, "append", write, checkpoint, "ingest", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
