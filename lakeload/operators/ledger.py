"""The append-only audit ledger: batches and tasks as Parquet tables.

Layout under a ledger root::

    <root>/batches/   one row per batch event  (seq 1 = opened, seq 2 = closed)
    <root>/tasks/     one row per task event   (seq 1 = STARTED, seq 2 = SUCCESS or FAILED)
    <root>/files/     one row per file that a load read

Rows are only ever appended; the row with the highest ``seq`` per key is current
(``lakeload.operators.ledger_state``). A ledger may also be given history that lives elsewhere,
such as an exported audit table; reads union it with the appended rows. One process writes a
ledger at a time.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import EPOCH, FAILED, STARTED, SUCCESS, from_micros, ts_lit, utc
from lakeload.operators.ledger_state import current_batches, current_tasks, next_window_starts

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("batch_desc", T.StringType()),
        T.StructField("run_by", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

TASK_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_database", T.StringType()),
        T.StructField("key_column", T.StringType()),
        T.StructField("target_system", T.StringType()),
        T.StructField("target_database", T.StringType()),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        # The target's schema after a successful load, as JSON; readers of the target use the newest.
        T.StructField("schema_json", T.StringType()),
    ]
)

FILE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mtime", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Batch:
    batch_id: int
    batch_name: str
    window_start: datetime
    window_end: datetime


@dataclass(frozen=True)
class TaskRecord:
    """Lineage and outcome of one table's load in one batch."""

    source: str
    target: str
    task_name: str
    load_type: str
    source_system: str | None = None
    source_database: str | None = None
    key_column: str | None = None
    target_system: str | None = None
    target_database: str | None = None


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


class Ledger:
    def __init__(
        self,
        root: str,
        batch_history: DataFrame | None = None,
        task_history: DataFrame | None = None,
        spark: SparkSession | None = None,
    ):
        self.root = root.rstrip("/")
        self.spark = spark or (batch_history.sparkSession if batch_history is not None else SparkSession.active())
        self._batch_history = batch_history
        self._task_history = task_history
        # Largest ids handed out so far. One process writes a ledger, so after the first read they
        # are kept here rather than read back for every event.
        self._max_ids: dict[str, int] = {}
        # State this writer recorded itself, so it need not read it back.
        self._last_success_end: dict[str, datetime] = {}
        self._open: dict[int, tuple[Batch, str | None, str]] = {}
        self._task_status: dict[int, dict[int, str]] = {}
        self._schemas: dict[str, str] = {}
        self._event_files: set[str] = set()
        # Loads of one batch may run on several driver threads; ids and cached state are shared.
        self._lock = threading.RLock()

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def tasks_path(self) -> str:
        return f"{self.root}/tasks"

    @property
    def files_path(self) -> str:
        return f"{self.root}/files"

    def _read(self, path: str, schema: T.StructType, history: DataFrame | None) -> DataFrame:
        appended = self.spark.read.schema(schema).parquet(path) if self._exists(path) else None
        parts = [p for p in (_conform(history, schema) if history is not None else None, appended) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def compact(self) -> dict[str, int]:
        """Merge the event files that this object wrote into one file per table; returns files merged per table.

        Every event is a small file, so a run of many loads should end with this. The merged file is published before
        the small files are deleted; a reader in between sees some rows twice, which is harmless because exact repeats
        count once. Files of earlier runs stay as they are.
        """
        merged = {}
        for path, schema in ((self.batches_path, BATCH_SCHEMA), (self.tasks_path, TASK_SCHEMA)):
            if not self._exists(path):
                merged[path.rsplit("/", 1)[-1]] = 0
                continue
            jvm = self.spark.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            old = [st.getPath() for st in fs.listStatus(folder) if st.getPath().getName() in self._event_files]
            if len(old) <= 1:
                merged[path.rsplit("/", 1)[-1]] = len(old)
                continue
            rows = self.spark.read.schema(schema).parquet(*[p.toString() for p in old])
            staging = f"{self.root}/_compacting-{uuid.uuid4().hex}"
            rows.coalesce(1).write.parquet(staging)
            staged = jvm.org.apache.hadoop.fs.Path(staging)
            for st in fs.listStatus(staged):
                name = st.getPath().getName()
                if name.startswith("part-"):
                    final = jvm.org.apache.hadoop.fs.Path(f"{path}/compacted-{uuid.uuid4().hex}-{name}")
                    if not fs.rename(st.getPath(), final):
                        raise OSError(f"could not publish the merged ledger file {final}; the old files are kept")
            fs.delete(staged, True)
            for p in old:
                fs.delete(p, False)
            merged[path.rsplit("/", 1)[-1]] = len(old)
        return merged

    def batches(self) -> DataFrame:
        return self._read(self.batches_path, BATCH_SCHEMA, self._batch_history)

    def tasks(self) -> DataFrame:
        return self._read(self.tasks_path, TASK_SCHEMA, self._task_history)

    def loaded_files(self) -> DataFrame:
        """The files that successful tasks of batches which did not fail have read."""
        done = current_tasks(self.tasks()).where(F.col("status") == SUCCESS).select("task_id")
        failed = current_batches(self.batches()).where(F.col("status") == FAILED).select("batch_id")
        return self._read(self.files_path, FILE_SCHEMA, None).join(done, "task_id", "left_semi").join(failed, "batch_id", "left_anti").select(FILE_SCHEMA.names)

    def _append(self, rows: DataFrame, path: str, schema: T.StructType) -> None:
        """Append the rows of a DataFrame (bulk events) with a Spark write."""
        _conform(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _append_rows(self, rows: list[tuple], path: str, schema: T.StructType) -> None:
        """Append a few event rows as one small Parquet file.

        Single events are written straight through the Hadoop file system API: the file is
        written under a hidden name (readers skip names starting with ``.``) and renamed into
        place, so a reader never sees a partial file and a crash leaves no visible row.
        """
        import pyarrow as pa
        import pyarrow.parquet as pq

        arrow_types = {
            T.LongType(): pa.int64(),
            T.StringType(): pa.string(),
            T.TimestampType(): pa.timestamp("us", tz="UTC"),
        }
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.Table.from_arrays(
            [pa.array(list(col), arrow_types[f.dataType]) for col, f in zip(columns, schema.fields)],
            names=[f.name for f in schema.fields],
        )
        sink = pa.BufferOutputStream()
        pq.write_table(table, sink)
        data = sink.getvalue().to_pybytes()
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        name = f"part-{uuid.uuid4().hex}.parquet"
        final = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
        temp = jvm.org.apache.hadoop.fs.Path(f"{path}/.{name}.inprogress")
        fs = final.getFileSystem(conf)
        out = fs.create(temp, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        if not fs.rename(temp, final):
            raise OSError(f"could not publish ledger file {final}")
        self._event_files.add(name)

    def _max_id(self, df: DataFrame, column: str) -> int:
        if column not in self._max_ids:
            value = df.agg(F.max(column)).first()[0]
            self._max_ids[column] = int(value) if value is not None else 0
        return self._max_ids[column]

    # --- batches -----------------------------------------------------------------------------

    def open_batches(
        self,
        starts: DataFrame,
        now: datetime,
        run_by: str,
        batch_desc: str | None = None,
        first_id: int | None = None,
    ) -> DataFrame:
        """Append a ``STARTED`` row with a new id for each ``batch_name, window_start`` in ``starts``.

        Ids continue from the ledger's largest, or from ``first_id`` when given (which must not
        collide with an id in use). Returns the appended rows, read back from the ledger.
        """
        base = self._max_id(self.batches(), "batch_id") if first_id is None else int(first_id) - 1
        recorded = ts_lit(now)
        # One row per batch name: a short list, ordered once to hand out consecutive ids.
        rows = starts.select(
            (F.lit(base) + F.row_number().over(Window.orderBy("batch_name"))).cast("bigint").alias("batch_id"),
            F.lit(1).cast("bigint").alias("seq"),
            "batch_name",
            F.lit(batch_desc).cast("string").alias("batch_desc"),
            F.lit(run_by).alias("run_by"),
            F.lit(STARTED).alias("status"),
            "window_start",
            recorded.alias("window_end"),
            recorded.alias("recorded_at"),
        )
        self._append(rows, self.batches_path, BATCH_SCHEMA)
        opened = (
            self.spark.read.schema(BATCH_SCHEMA)
            .parquet(self.batches_path)
            .where((F.col("seq") == 1) & (F.col("batch_id") > base) & (F.col("recorded_at") == recorded))
        )
        top = opened.agg(F.max("batch_id")).first()[0]
        if top is not None:
            self._max_ids["batch_id"] = max(self._max_ids.get("batch_id", 0), int(top))
        return opened

    def open_batch(
        self,
        batch_name: str,
        now: datetime,
        run_by: str,
        batch_desc: str | None = None,
        window_start: datetime | None = None,
        batch_id: int | None = None,
    ) -> Batch:
        """Open one batch: its window runs from the name's last successful window end to ``now``.

        ``window_start`` overrides the start, for a first run that should not reach back to the
        epoch; ``batch_id`` chooses the id (it must not be in use).
        """
        now = utc(now)
        if window_start is None:
            if batch_name not in self._last_success_end:
                row = (
                    next_window_starts(self.batches())
                    .where(F.col("batch_name") == batch_name)
                    .select(F.unix_micros("window_start").alias("ws"))
                    .first()
                )
                self._last_success_end[batch_name] = from_micros(row.ws) if row is not None else EPOCH
            window_start = self._last_success_end[batch_name]
        window_start = utc(window_start)
        if batch_id is None:
            batch_id = self._max_id(self.batches(), "batch_id") + 1
        self._max_ids["batch_id"] = max(self._max_ids.get("batch_id", 0), int(batch_id))
        self._append_rows(
            [(int(batch_id), 1, batch_name, batch_desc, run_by, STARTED, window_start, now, now)],
            self.batches_path,
            BATCH_SCHEMA,
        )
        batch = Batch(int(batch_id), batch_name, window_start, now)
        self._open[batch.batch_id] = (batch, batch_desc, run_by)
        self._task_status[batch.batch_id] = {}
        return batch

    def close_batches(self, outcomes: DataFrame, now: datetime) -> None:
        """Append the closing row (seq 2) of each ``batch_id, status`` in ``outcomes``."""
        opened = current_batches(self.batches()).drop("seq", "status", "recorded_at")
        rows = outcomes.join(opened, "batch_id").select(
            "batch_id",
            F.lit(2).cast("bigint").alias("seq"),
            "batch_name",
            "batch_desc",
            "run_by",
            "status",
            "window_start",
            "window_end",
            ts_lit(now).alias("recorded_at"),
        )
        self._append(rows, self.batches_path, BATCH_SCHEMA)

    def settle_batch(self, batch_id: int, now: datetime, failed: bool = False) -> tuple[str, str]:
        """Close a batch once: ``SUCCESS`` only if every task is currently ``SUCCESS`` and ``failed`` is not set.

        Returns ``(previous_status, status)``. A batch that is already closed keeps its status.
        """
        if batch_id in self._open:
            batch, desc, run_by = self._open.pop(batch_id)
            statuses = self._task_status.pop(batch_id, {})
            status = SUCCESS if not failed and all(s == SUCCESS for s in statuses.values()) else FAILED
            self._append_rows(
                [(batch.batch_id, 2, batch.batch_name, desc, run_by, status, batch.window_start, batch.window_end,
                  utc(now))],
                self.batches_path,
                BATCH_SCHEMA,
            )
            if status == SUCCESS:
                known = self._last_success_end.get(batch.batch_name)
                if known is None or batch.window_end > known:
                    self._last_success_end[batch.batch_name] = batch.window_end
            else:
                self._schemas.clear()  # they may come from this batch's loads, which are rolled back
            return STARTED, status
        current = current_batches(self.batches()).where(F.col("batch_id") == batch_id).first()
        if current is None:
            raise KeyError(f"batch {batch_id} is not in the ledger")
        if current.status != STARTED:
            return current.status, current.status
        ok = (
            current_tasks(self.tasks())
            .where(F.col("batch_id") == batch_id)
            .agg(F.bool_and(F.coalesce(F.col("status") == SUCCESS, F.lit(False))))
            .first()[0]
        )
        status = SUCCESS if not failed and (ok is None or ok) else FAILED
        outcome = self.spark.createDataFrame([(batch_id, status)], "batch_id bigint, status string")
        self.close_batches(outcome, now)
        self._last_success_end.clear()
        self._schemas.clear()
        return STARTED, status

    # --- tasks -------------------------------------------------------------------------------

    def next_task_id(self) -> int:
        """A new task id; ids are handed out once, so a retried load gets a new task."""
        with self._lock:
            task_id = self._max_id(self.tasks(), "task_id") + 1
            self._max_ids["task_id"] = task_id
            return task_id

    def record_task(
        self,
        batch: Batch,
        task_id: int,
        record: TaskRecord,
        status: str,
        now: datetime,
        source_count: int = 0,
        target_count: int = 0,
        error: str | None = None,
        schema_json: str | None = None,
    ) -> None:
        """Append one task event; ``STARTED`` is seq 1 and the final status seq 2."""
        seq = 1 if status == STARTED else 2
        row = (
            batch.batch_id, seq, task_id, record.source, record.target, record.task_name, status, record.load_type,
            record.source_system, record.source_database, record.key_column, record.target_system,
            record.target_database, int(source_count), int(target_count), error, utc(now), schema_json,
        )
        self._append_rows([row], self.tasks_path, TASK_SCHEMA)
        with self._lock:
            self._task_status.setdefault(batch.batch_id, {})[task_id] = status
            if status == SUCCESS and schema_json is not None:
                self._schemas[record.target] = schema_json

    def record_files(self, batch: Batch, task_id: int, record: TaskRecord, files: DataFrame) -> None:
        """Append the files (``path, mtime, length``) that a task reads."""
        known = {"batch_id": batch.batch_id, "task_id": task_id, "source": record.source, "target": record.target}
        # A folder for each task, as loads that run side by side cannot append to one.
        self._append(files.withColumns({k: F.lit(v) for k, v in known.items()}), f"{self.files_path}/load={task_id}", FILE_SCHEMA)

    def target_schema_json(self, target: str) -> str | None:
        """The schema JSON recorded by the latest successful load of ``target`` in a batch that did not fail."""
        if target not in self._schemas:
            row = (
                current_tasks(self.tasks())
                .join(current_batches(self.batches()).where(F.col("status") == FAILED).select("batch_id"), "batch_id", "left_anti")
                .where((F.col("target") == target) & (F.col("status") == SUCCESS) & F.col("schema_json").isNotNull())
                .orderBy(F.desc("recorded_at"), F.desc("task_id"))
                .select("schema_json")
                .limit(1)
                .collect()
            )
            if not row:
                return None
            self._schemas[target] = row[0].schema_json
        return self._schemas[target]


def open_batch(ledger: Ledger, name: str, desc: str | None, run_by: str, now: datetime) -> Batch:
    """Register a run: its window starts at the name's last successful window end (else the epoch)
    and ends at ``now``."""
    return ledger.open_batch(name, now=now, run_by=run_by, batch_desc=desc)


def upsert_task_status(ledger: Ledger, events: DataFrame) -> DataFrame:
    """Append task events (rows shaped like the task ledger) and return every task's current row.

    ``STARTED`` events are seq 1 and final events seq 2; the current row per task is the one with
    the highest seq, so replaying the same events changes nothing.
    """
    rows = events.withColumn(
        "seq", F.when(F.col("status") == STARTED, F.lit(1)).otherwise(F.lit(2)).cast("bigint")
    )
    with ledger._lock:  # two Spark writes cannot append to one folder at once
        ledger._append(rows, ledger.tasks_path, TASK_SCHEMA)
    return current_tasks(ledger.tasks())


def close_batch(ledger: Ledger, batch_id: int, now: datetime) -> DataFrame:
    """Settle a batch once; ``batch_id, previous_status, status`` (a closed batch keeps its status)."""
    previous, status = ledger.settle_batch(batch_id, now)
    return ledger.spark.createDataFrame(
        [(int(batch_id), previous, status)], "batch_id bigint, previous_status string, status string"
    )
