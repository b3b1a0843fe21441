"""Ingest delivered CSV lines into a typed vehicle table keyed by file and line.

For every ``(source_file, line_no)`` only the latest delivery counts: the
largest ``ingested_at``, then the largest ``line_id``.  That line is typed by
the descriptor; it enters the typed table when it has exactly the layout's
width and every value fits its declared type, and the quarantine otherwise.
Rows stay as typed: nothing is trimmed, case-folded or filtered.

A :class:`VehicleTable` takes in one batch after another and rewrites only the
parts of the table whose files a batch delivers.  As the latest delivery wins
whatever the order of the batches, merging one again changes nothing.

Restartable ingestion keeps an append-only delivery log: every arrival batch
is written under its own batch folder (rewriting that folder is idempotent)
and a ledger marker is written only after the batch's data is complete.  The
table then takes in the committed batches that it doesn't hold yet.  A run can
stop before, during or after any of this and start again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.functions.fence import fence
from fleetseg.operators.lines import split_lines
from fleetseg.plans import inputs
from fleetseg.session import new_work_folder, path_exists
from fleetseg.sources.descriptor import FieldSpec, field_specs, typed_columns
from fleetseg.sources.parted_table import PartedTable

KEY = ("source_file", "line_no")
DELIVERY_COLUMNS = ("line_id", "source_file", "line_no", "ingested_at", "line")
TYPED_STATUS, QUARANTINE_STATUS = "typed", "quarantine"


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: its latest delivery.

    A row-number filter over the key lets Spark keep only each task's best
    row per key before the shuffle, so re-delivered files cost little.
    """
    order = Window.partitionBy(*KEY).orderBy(F.col("ingested_at").desc(), F.col("line_id").desc())
    return lines.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") == 1).drop("_pick")


def type_deliveries(latest: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Latest deliveries typed by the descriptor with ``status`` and ``reason``.

    ``reason`` is ``width`` for a line without the layout's width, else
    ``type:`` and the failing field names, else NULL.
    """
    split = split_lines(latest.select(*DELIVERY_COLUMNS))
    columns, bad = typed_columns(list(specs), F.col("fields"))
    typed = split.select(*DELIVERY_COLUMNS, "n_fields", *columns, bad)
    reason = (F.when(F.col("n_fields") != len(specs), F.lit("width"))
              .when(F.size("bad_fields") > 0, F.concat(F.lit("type:"), F.array_join("bad_fields", ","))))
    status = F.when(reason.isNull(), F.lit(TYPED_STATUS)).otherwise(F.lit(QUARANTINE_STATUS))
    return fence(typed.withColumn("reason", reason).withColumn("status", status))


def typed_table_columns(specs: Sequence[FieldSpec]) -> list[str]:
    return [*KEY, "line_id", "ingested_at", *[s.name for s in specs]]


QUARANTINE_COLUMNS = (*KEY, "line_id", "ingested_at", "reason", "line")
PARTS, LINES_TOGETHER = 32, 100_000


class VehicleTable:
    """The typed table and its quarantine below ``path``: the latest delivery of every line.

    Lines are dealt to ``parts`` by file and block of ``LINES_TOGETHER`` lines, so a small
    delivery touches few parts and a large file fills many.  A large table needs
    more parts; their number must stay the same for one table.
    """

    def __init__(self, spark: SparkSession, path: str, specs: Sequence[FieldSpec], parts: int = PARTS):
        types = {"string": "STRING", "integer": "INT", "number": "DOUBLE", "date": "INT"}
        fields = ", ".join(f"`{s.name}` {types[s.field_type]}" for s in specs)
        schema = (f"source_file STRING, line_no INT, line_id BIGINT, ingested_at TIMESTAMP, {fields}, reason STRING, line STRING, "
                  "priority INT, replaced_typed BOOLEAN")
        self.specs, self.parts = specs, parts
        self.table = PartedTable(spark, path, spark.createDataFrame([], schema).schema)

    def merge(self, lines: DataFrame, priority: int = 0, batches: Sequence[str] = ()) -> None:
        """Take in a batch of delivered lines; of deliveries at the same time the higher ``priority`` wins.

        The parts that the batch touches are read, merged and written in one shuffle, with about
        one task for each; all others keep their files.  ``batches`` names what is taken in.
        """
        part = F.pmod(F.xxhash64("source_file", F.floor(F.col("line_no") / LINES_TOGETHER)), F.lit(self.parts)).cast("int").alias("part")
        touched = [r.part for r in lines.select(part).distinct().collect()]
        tasks, held = max(1, len(touched)), self.table.folders().keys() & set(touched)
        latest = latest_deliveries(lines)
        # Lines are shorter as text than as typed rows, so without rows to merge them with they travel to their parts as text.
        judged = type_deliveries(latest if held else latest.repartitionById(tasks, part), self.specs)
        line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        columns = [c for c in self.table.schema.names if c not in ("line", "priority", "replaced_typed")]
        new = judged.select(*columns, line, F.lit(priority).alias("priority"), F.lit(False).alias("replaced_typed"))

        if not held:
            self.table.exchange(new.select(part, *self.table.schema.names), touched, batches)
            return

        def side(rows: DataFrame, is_new: bool) -> DataFrame:
            return rows.select(part, F.struct(*self.table.schema.names).alias("row"), F.lit(is_new).alias("is_new"))

        both = side(self.table.read(touched), False).union(side(new, True)).repartitionById(tasks, "part")
        old, fresh = (F.first(F.when(F.col("is_new") == flag, F.col("row")), ignorenulls=True).alias(name) for flag, name in ((False, "old"), (True, "fresh")))
        order = ("ingested_at", "priority", "line_id")
        later = F.struct(*[F.col(f"fresh.{c}") for c in order]) > F.struct(*[F.col(f"old.{c}") for c in order])
        was_typed = F.col("old").isNotNull() & F.col("old.reason").isNull()
        chosen = F.when(F.col("fresh").isNull() | (F.col("old").isNotNull() & ~later), F.col("old")).otherwise(F.col("fresh").withField("replaced_typed", was_typed))
        self.table.exchange(both.groupBy("part", *[f"row.{c}" for c in KEY]).agg(old, fresh).select("part", chosen.alias("row")).select("part", "row.*"), touched, batches)

    def typed(self) -> DataFrame:
        """Every line whose latest delivery is sound, with its typed fields."""
        return self.table.read().where("reason is null").select(*typed_table_columns(self.specs))

    def quarantine(self) -> DataFrame:
        """Every line whose latest delivery failed, with the reason."""
        return self.table.read().where("reason is not null").select(*QUARANTINE_COLUMNS)

    def changes(self) -> DataFrame:
        """The typed table with ``change``: ``kept`` for lines of priority 0, else ``updated`` or ``inserted``.

        A line was updated if the typed table held its key when it came.
        """
        change = F.when(F.col("priority") == 0, "kept").when(F.col("replaced_typed"), "updated").otherwise("inserted")
        return self.table.read().where("reason is null").select(*typed_table_columns(self.specs), change.alias("change"))


def vehicle_table(spark: SparkSession, folder: str, purpose: str) -> VehicleTable:
    """A new, empty table typed by the descriptor in ``folder``."""
    return VehicleTable(spark, new_work_folder(spark, purpose), field_specs(inputs.descriptor(spark, folder)))


def ingest_vehicle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed vehicle table of the latest delivery of every file line; failures go to a quarantine."""
    table = vehicle_table(spark, folder, "ingest")
    table.merge(inputs.lines(spark, folder))
    return table.typed()


def merge_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of ``vehicle_lines`` after a later batch of corrected, outdated and new files is merged into it."""
    table = vehicle_table(spark, folder, "merge")
    table.merge(inputs.lines(spark, folder))
    table.merge(inputs.redeliveries(spark, folder), priority=1)
    return table.changes().select(*KEY, "line_id", "ingested_at", "manufacturer", "year", "euro_standard", "engine_capacity",
                                  "fuel_type", "co2", L.COST_6000, L.COST_12000, "change")


class DeliveryLog:
    """Append-only log of delivery batches below ``root`` with a ledger of committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _marker(self, batch: str) -> str:
        return f"{self.root}/_applied/{batch}"

    def applied(self, batch: str) -> bool:
        return path_exists(self.spark, self._marker(batch))

    def append(self, batch: str, lines: DataFrame) -> None:
        """Write one batch (idempotently) and then commit it in the ledger."""
        if self.applied(batch):
            return
        lines.select(*DELIVERY_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/log/batch={batch}")
        self.commit(batch)

    def commit(self, batch: str) -> None:
        """Record in the ledger that ``batch`` is completely written."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(self._marker(batch))
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(marker, True).close()

    def committed_batches(self) -> list[str]:
        """Names of all batches committed in the ledger."""
        jvm = self.spark.sparkContext._jvm
        ledger = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_applied")
        fs = ledger.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(ledger):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(ledger))

    def committed(self, batches: Sequence[str] | None = None) -> DataFrame:
        """All deliveries of the committed batches (among ``batches`` when given)."""
        chosen = self.committed_batches() if batches is None else [b for b in batches if self.applied(b)]
        paths = [f"{self.root}/log/batch={b}" for b in chosen]
        schema = "line_id BIGINT, source_file STRING, line_no INT, ingested_at TIMESTAMP, line STRING"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def ingest_in_batches(lines: DataFrame, root: str, unit: str = "year", max_batches: int | None = None) -> list[str]:
    """Append the lines that no committed batch holds, by arrival period, oldest first; returns all committed batches.

    What is pending follows from the ``line_id`` of the applied lines, so lines
    that arrive later in a period already ingested are taken up by the next run.
    One Spark job writes all pending batches, each to a folder named for its
    period and the number of batches before it; they are then committed in
    order.  A run that stops before a commit leaves the batch pending.
    ``max_batches`` bounds how many batches this run applies.
    """
    log = DeliveryLog(lines.sparkSession, root)
    committed = log.committed_batches()
    period = F.coalesce(F.date_format(F.date_trunc(unit, "ingested_at"), "yyyyMMdd"), F.lit("undated"))
    pending = lines.select(*DELIVERY_COLUMNS, F.concat(period, F.lit(f"-{len(committed):08d}")).alias("batch"))
    if committed:
        pending = pending.join(log.committed(committed).select("line_id"), "line_id", "left_anti").select(*DELIVERY_COLUMNS, "batch")
    names = sorted(r["batch"] for r in pending.select("batch").distinct().collect())[:max_batches]
    if names:
        (pending.where(F.col("batch").isin(names)).write.partitionBy("batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{root}/log"))
        for name in names:
            log.commit(name)
    return log.committed_batches()


def take_in_batches(log: DeliveryLog, table: VehicleTable) -> None:
    """Merge the committed batches of ``log`` that ``table`` doesn't hold yet."""
    known = set(table.table.batches())
    pending = [b for b in log.committed_batches() if b not in known]
    if pending:
        table.merge(log.committed(pending), batches=pending)


def append_vehicle_files_restartable(spark: SparkSession, folder: str, unit: str = "year") -> DataFrame:
    """Ingest deliveries in yearly arrival batches through a restartable log; the final typed table."""
    table = vehicle_table(spark, folder, "delivery-table")
    root = new_work_folder(spark, "delivery-log")
    ingest_in_batches(inputs.lines(spark, folder), root, unit)
    take_in_batches(DeliveryLog(spark, root), table)
    return table.typed().select(
        "source_file", "line_no", "line_id", "ingested_at", "manufacturer", "year", "engine_capacity",
        "fuel_type", "fuel_cost_12000_miles")


def _ingest_sql() -> str:
    from fleetseg.plans.line_jobs import TYPED_SCAN_VEHICLE_LINES_SQL

    scan = TYPED_SCAN_VEHICLE_LINES_SQL
    return f"""WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no
                                              ORDER BY ingested_at DESC, line_id DESC) AS pick
                 FROM vehicle_lines) WHERE pick = 1),
typed AS ({scan})
SELECT l.source_file, l.line_no, l.line_id, l.ingested_at, {', '.join('t.' + c for c in L.VEHICLE_FIELDS)}
FROM latest l JOIN typed t ON l.line_id = t.line_id WHERE len(t.bad_fields) = 0"""


INGEST_VEHICLE_FILES_SQL = _ingest_sql()

# The latest lines of both tables judged as one table, beside the keys that the first alone would hold.
MERGE_REDELIVERED_FILES_SQL = f"""WITH before AS ({INGEST_VEHICLE_FILES_SQL}),
arrived AS (
  SELECT *, 0 AS priority FROM vehicle_lines UNION ALL SELECT *, 1 FROM vehicle_redeliveries
),
winners AS (
  SELECT *, 1 AS pick FROM arrived QUALIFY row_number() OVER (
    PARTITION BY source_file, line_no ORDER BY ingested_at DESC, priority DESC, line_id DESC) = 1
),
after_merge AS ({INGEST_VEHICLE_FILES_SQL.replace('vehicle_lines', 'winners')})
SELECT a.source_file, a.line_no, a.line_id, a.ingested_at, a.manufacturer, a.year, a.euro_standard, a.engine_capacity,
  a.fuel_type, a.co2, a.fuel_cost_6000_miles, a.fuel_cost_12000_miles,
  CASE WHEN w.priority = 0 THEN 'kept' WHEN b.line_no IS NOT NULL THEN 'updated' ELSE 'inserted' END AS change
FROM after_merge a JOIN winners w ON w.line_id = a.line_id
LEFT JOIN before b ON b.source_file = a.source_file AND b.line_no = a.line_no"""
APPEND_VEHICLE_FILES_RESTARTABLE_SQL = (
    "SELECT source_file, line_no, line_id, ingested_at, manufacturer, year, engine_capacity, fuel_type, "
    f"fuel_cost_12000_miles FROM ({INGEST_VEHICLE_FILES_SQL})")
