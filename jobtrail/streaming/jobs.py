"""The streaming jobs.

Each function starts a streaming query and returns it; the caller decides how
long it runs (``awaitTermination``, ``processAllAvailable`` or a trigger).
Each has a reader function that returns the sink's current table.

``checkpoint`` must be on storage that survives the loss of a machine; the
default is a folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from jobtrail.functions.status import is_final_state, state_code, state_name
from jobtrail.functions.time import seconds_between
from jobtrail.operators import freshness
from jobtrail.operators import ledger as ledger_ops
from jobtrail.operators import runs as run_ops
from jobtrail.schemas import LAUNCHES, LEDGER, LOG_FILES, REQUEST_RECORDS, STATE_CHANGES
from jobtrail.session import checkpoint_root
from jobtrail.sources.logs import decode_logs
from jobtrail.sources.requests import classify_request_records, parse_requests
from jobtrail.streaming.sinks import (
    BATCH_ID,
    BatchParts,
    latest_base,
    near,
    read_initial,
    write_base,
    write_initial,
)


def _checkpoint(spark: SparkSession, checkpoint: str | None, name: str) -> str:
    return checkpoint or f"{checkpoint_root(spark)}/streams/{name}"


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --- ledger from queued writes ---------------------------------------------

def _merged_ledger(
    spark: SparkSession,
    root: str,
    before: int | None = None,
    keys: DataFrame | None = None,
    slim: bool = False,
) -> DataFrame:
    """The ledger held by a folder of ledger parts, up to (not including) ``before``.

    Starts from the newest base that ``compact_ledger`` wrote below ``before``, else
    the initial content, and merges the parts after it, or their compacted copies. With ``keys`` only those work
    orders are read; with ``slim`` the log text is left out.
    """
    base, upto = latest_base(spark, root, LEDGER, before)
    start = base if base is not None else read_initial(spark, root, LEDGER)
    parts = BatchParts(spark, root, LEDGER).read(before=before, since=upto + 1).drop(BATCH_ID)
    frames = [parts] + ([start] if start is not None else [])
    if keys is not None:
        frames = [f.join(keys, ledger_ops.KEY, "left_semi") for f in frames]
    if slim:
        frames = [ledger_ops.without_log_text(f) for f in frames]
    return ledger_ops.upsert_ledger(frames[0], frames[1] if len(frames) > 1 else None)


def _last_writes(parts: DataFrame) -> DataFrame:
    """One row per key of some ledger parts, the one that wins."""
    return ledger_ops.upsert_ledger(parts).withColumn(BATCH_ID, F.lit(None).cast("long"))


def stream_ledger(
    writes: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    stored: DataFrame | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the ledger current as queued writes arrive.

    ``stored`` (the ledger before the stream) becomes the sink's initial
    content, written once under ``<sink>/initial``. Each batch's writes are
    reduced to one winner per key and written as the batch's part. The ledger
    is the merge of the initial content and all parts (``read_stream_ledger``);
    because the merge keeps the largest (run_id, phase), a late older write or
    a replay changes nothing, and the order of batches does not matter.

    With ``compact_every``, that many parts are merged into one copy, that many
    copies into a larger one, and so on, so a row is written anew only a
    logarithmic number of times. Readers take the largest copies and skip what
    they cover. Parts are never deleted.
    """
    spark = writes.sparkSession
    if stored is not None:
        write_initial(stored.select(*LEDGER.fieldNames()), sink)
    parts = BatchParts(spark, sink, LEDGER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts.write(ledger_ops.upsert_ledger(batch), batch_id)
        if compact_every:
            parts.compact(batch_id, compact_every, _last_writes)

    return _start(writes, handle, _checkpoint(spark, checkpoint, "ledger"), trigger)


def read_stream_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """The ledger held by a ``stream_ledger`` sink: its parts merged over its initial content."""
    return _merged_ledger(spark, sink)


def compact_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """Fold the parts of a ``stream_ledger`` sink into one new base table, and return that table.

    The base is written beside what it replaces and counts once it is finished, so the sink reads
    the same at any moment, and a compaction that stopped can simply be run again. Later reads
    start from the base and no longer open the folded parts. Without new parts nothing is written.
    """
    last = BatchParts(spark, sink, LEDGER).last_batch()
    if last is None:
        return read_stream_ledger(spark, sink)
    write_base(_merged_ledger(spark, sink, before=last + 1), sink, last)
    return latest_base(spark, sink, LEDGER, before=last + 1)[0]


STATUS_COUNTS = (
    StructType().add("job_status", IntegerType()).add("rows", LongType())
)


def ledger_status_stream(
    writes: DataFrame,
    stored: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep a count of ledger keys per status while writes stream in.

    The ledger parts are kept as in ``stream_ledger`` under ``<sink>/ledger``.
    Each batch then looks only at the keys it wrote: their merged row before
    the batch and after it. A key whose status changes leaves its old count
    and joins its new one, so the counts always sum to the number of keys.
    The batch's counts (the previous batch's counts, or the stored ledger's
    before the first batch, plus these changes) are written as its version
    under ``<sink>/counts``; a replayed batch recomputes the same version.
    """
    spark = writes.sparkSession
    key = ledger_ops.KEY
    ledger_parts = BatchParts(spark, f"{sink}/ledger", LEDGER)
    counts = BatchParts(spark, f"{sink}/counts", STATUS_COUNTS)
    write_initial(stored.select(*LEDGER.fieldNames()), f"{sink}/ledger")
    stored_counts = stored.groupBy("job_status").agg(F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        winners = ledger_ops.upsert_ledger(batch)
        ledger_parts.write(winners, batch_id)
        keys = ledger_parts.read().where(F.col(BATCH_ID) == batch_id).select(key).distinct()
        # Only the status and the order decide the counts, so the scans skip
        # the log text; only the keys this batch wrote are merged.
        root = f"{sink}/ledger"
        old = _merged_ledger(spark, root, batch_id, keys, slim=True).select(
            "job_status", F.lit(-1).alias("d")
        )
        new = _merged_ledger(spark, root, batch_id + 1, keys, slim=True).select(
            "job_status", F.lit(1).alias("d")
        )
        earlier = counts.read(before=batch_id)
        last = earlier.select(F.max(BATCH_ID)).scalar()
        base = stored_counts.where(last.isNull()).unionByName(
            earlier.where(F.col(BATCH_ID) == last).drop(BATCH_ID)
        )
        changes = old.unionByName(new).groupBy("job_status").agg(F.sum("d").alias("rows"))
        total = base.unionByName(changes).groupBy("job_status").agg(
            F.sum("rows").cast("long").alias("rows")
        )
        counts.write(total.where(F.col("rows") > 0), batch_id)
        if compact_every:
            ledger_parts.compact(batch_id, compact_every, _last_writes)

    return _start(writes, handle, _checkpoint(spark, checkpoint, "ledger_status"), trigger)


def read_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest per-status counts of a ``ledger_status_stream`` sink."""
    return BatchParts(spark, f"{sink}/counts", STATUS_COUNTS).latest()


# --- terminal states from state callbacks -----------------------------------

TERMINAL = (
    StructType()
    .add("run_id", LongType())
    .add("state", StringType())
    .add("final_seq", LongType())
    .add("final_at", TimestampType())
    .add("events", LongType())
)


def terminal_states_stream(
    state_changes: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Track each run's first final state as callbacks arrive in landing order.

    Copies of a callback have the same seq; they are dropped by a de-duplication
    that remembers every callback, so one that lands however late still counts.
    That state grows with the callbacks and needs the RocksDB state store. A
    streaming aggregate per run then keeps the
    smallest final seq (so a late, earlier final state replaces a later one)
    and the count of callbacks, in the state store. Each batch writes the runs
    it updated as its part; the table is the latest row per run.
    """
    spark = state_changes.sparkSession
    distinct = state_changes.dropDuplicates(["run_id", "seq"])
    final_seq = F.when(is_final_state(F.col("state")), F.col("seq"))
    per_run = distinct.groupBy("run_id").agg(
        F.min(final_seq).alias("final_seq"),
        F.min_by(state_code(F.col("state")), final_seq).alias("_code"),
        F.min_by(F.col("changed_at"), final_seq).alias("final_at"),
        F.count(F.lit(1)).alias("events"),
    )
    table = per_run.select(
        "run_id", state_name(F.col("_code")).alias("state"), "final_seq", "final_at", "events"
    )
    parts = BatchParts(spark, sink, TERMINAL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts.write(batch, batch_id)
        if compact_every:
            parts.compact(batch_id, compact_every)

    writer = (
        table.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", _checkpoint(spark, checkpoint, "terminal_states"))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_terminal_states(spark: SparkSession, sink: str) -> DataFrame:
    """The current terminal state per run: each run's row from its latest batch."""
    parts = BatchParts(spark, sink, TERMINAL).read()
    row = F.struct(*[F.col(c) for c in TERMINAL.fieldNames()])
    latest = parts.groupBy("run_id").agg(F.max_by(row, F.col(BATCH_ID)).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in TERMINAL.fieldNames()])


# --- request intake ---------------------------------------------------------

REQUESTS = (
    StructType()
    .add("run_id", LongType())
    .add("job_biz_id", StringType())
    .add("app_name", StringType())
    .add("is_async", BooleanType())
    .add("request_text", StringType())
    .add("record_id", LongType())
)
QUARANTINE = (
    StructType()
    .add("record_id", LongType())
    .add("received_at", TimestampType())
    .add("body", StringType())
    .add("reason", StringType())
)


def first_landed(requests: DataFrame) -> DataFrame:
    """Each run's request with the smallest record_id."""
    others = [name for name in requests.columns if name != "run_id"]
    first = requests.groupBy("run_id").agg(F.min_by(F.struct(*others), F.col("record_id")).alias("r"))
    return first.select("run_id", "r.*")


def request_intake_stream(
    records: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Parse request bodies as they land; bad ones go to a quarantine.

    A batch writes each run's first valid record under ``<sink>/requests`` and
    its invalid records under ``<sink>/quarantine``; it reads nothing that earlier
    batches wrote. A request that lands again later is dropped when the table is
    read (``read_intake``) or compacted: a run's smallest record_id wins.
    """
    spark = records.sparkSession
    accepted = BatchParts(spark, f"{sink}/requests", REQUESTS)
    quarantine = BatchParts(spark, f"{sink}/quarantine", QUARANTINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_request_records(batch)
        quarantine.write(
            classified.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames()),
            batch_id,
        )
        accepted.write(parse_requests(batch), batch_id)
        if compact_every:
            accepted.compact(batch_id, compact_every, first_landed)
            quarantine.compact(batch_id, compact_every)

    return _start(records, handle, _checkpoint(spark, checkpoint, "requests"), trigger)


def read_intake(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine) accepted so far by ``request_intake_stream``."""
    requests = first_landed(BatchParts(spark, f"{sink}/requests", REQUESTS).read()).drop(BATCH_ID)
    quarantine = BatchParts(spark, f"{sink}/quarantine", QUARANTINE).read().drop(BATCH_ID)
    return requests, quarantine


# --- log intake -------------------------------------------------------------

DECODED_LOGS = (
    StructType()
    .add("path", StringType())
    .add("run_id", LongType())
    .add("charset", StringType())
    .add("log_text", StringType())
    .add("decode_ok", BooleanType())
    .add("length", LongType())
)


def log_intake_stream(
    log_files: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Decode launcher log files as they land (rows in the log_files layout).

    Undecodable files are kept with decode_ok false; they never stop the
    stream. Each batch's decoded files are its part.
    """
    spark = log_files.sparkSession

    parts = BatchParts(spark, sink, DECODED_LOGS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts.write(decode_logs(batch), batch_id)
        if compact_every:
            parts.compact(batch_id, compact_every)

    return _start(log_files, handle, _checkpoint(spark, checkpoint, "logs"), trigger)


def read_decoded_logs(spark: SparkSession, sink: str) -> DataFrame:
    """Every file decoded so far by ``log_intake_stream``."""
    return BatchParts(spark, sink, DECODED_LOGS).read().drop(BATCH_ID)


# --- the job ledger from the four raw inputs --------------------------------

_KINDS = {
    "request_records": REQUEST_RECORDS,
    "launches": LAUNCHES,
    "state_changes": STATE_CHANGES,
    "log_files": LOG_FILES,
}


def _one_stream(inputs: dict[str, DataFrame]) -> DataFrame:
    """The four raw inputs as one stream of tagged rows, so one checkpoint orders them all."""
    tagged = []
    for name in _KINDS:
        cols = [
            F.struct(*[F.col(f.name) for f in schema.fields]).alias(other)
            if other == name
            else F.lit(None).cast(schema).alias(other)
            for other, schema in _KINDS.items()
        ]
        tagged.append(inputs[name].select(F.lit(name).alias("kind"), *cols))
    return reduce(DataFrame.unionByName, tagged)


def _by_kind(rows: DataFrame) -> dict[str, DataFrame]:
    """A batch of tagged rows as the four raw inputs again."""
    return {name: rows.where(F.col("kind") == name).select(f"{name}.*") for name in _KINDS}


ACCEPTED_REQUESTS = StructType([*REQUESTS.fields]).add("app_name_sent", StringType())

LOG_DIGEST = (
    StructType()
    .add("run_id", LongType())
    .add("decode_ok", BooleanType())
    .add("has_error", BooleanType())
    .add("lines", IntegerType())
    .add("masked_body", StringType())
)

#: What runs now contribute to the ledger. ``firm`` rows can't be withdrawn any more.
LEDGER_CHANGES = StructType([*LEDGER.fields]).add("firm", BooleanType()).add("withdrawn", BooleanType())

FIRST_FINALS = (
    StructType()
    .add("run_id", LongType())
    .add("final_seq", LongType())
    .add("code", IntegerType())
    .add("final_at", TimestampType())
)


def first_finals(state_changes: DataFrame) -> DataFrame:
    """Per run with a final callback: the smallest final seq, its state code and time."""
    finals = state_changes.where(is_final_state(F.col("state")))
    return finals.groupBy("run_id").agg(
        F.min("seq").alias("final_seq"),
        F.min_by(state_code(F.col("state")), F.col("seq")).alias("code"),
        F.min_by(F.col("changed_at"), F.col("seq")).alias("final_at"),
    )


def merge_first_finals(partials: DataFrame) -> DataFrame:
    """The first final state per run from partial rows of ``first_finals``."""
    merged = partials.groupBy("run_id").agg(
        F.min("final_seq").alias("final_seq"),
        F.min_by(F.col("code"), F.col("final_seq")).alias("code"),
        F.min_by(F.col("final_at"), F.col("final_seq")).alias("final_at"),
    )
    return merged.select("run_id", state_name(F.col("code")).alias("state"), "final_at")


def job_ledger_stream(
    inputs: dict[str, DataFrame],
    stored: DataFrame,
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Maintain the job ledger from the four raw inputs arriving as streams.

    ``inputs`` maps request_records, launches, state_changes and log_files to
    streaming DataFrames. They are unioned into one stream of tagged rows, so
    one checkpoint orders all four. Each batch:

    1. lists bad request bodies (``<sink>/quarantine``) and undecodable logs
       (``<sink>/undecodable``);
    2. keeps what each run contributes, once: its first valid request
       (``<sink>/requests``), its launch row (``<sink>/launches``), the digest
       of its log file - decodable, error flag, line count, masked text -
       (``<sink>/digests``), and, from its state callbacks, one row per run
       with a final state: the smallest final seq, its state and time
       (``<sink>/finals``; the first final state of a run is the minimum over
       these rows, so raw callbacks, the largest input, are never read again);
    3. looks up the runs it touched (a new request, launch, log or final state) in what is
       kept, and writes the ledger row that each of them now makes as the batch's part of
       ``<sink>/ledger``.

    The kept tables are sorted by run, and only the row groups near the touched runs are read.
    Nothing is looked up by work order, so a batch costs the same however long the stream has run
    and however often a work order is run again.

    The ledger is merged when it is read (``read_job_ledger``): the latest run of a work order
    wins, with the row that its latest batch gave it. Only one kind of write can be withdrawn: the
    final write of a run whose launch failed, if an undecodable log lands after it. Such a run is
    marked as withdrawn, and the next run's row counts again.

    With ``compact_every``, each table of the sink is compacted in levels (``BatchParts.compact``).
    """
    spark = next(iter(inputs.values())).sparkSession
    write_initial(stored.select(*LEDGER.fieldNames()), f"{sink}/ledger")
    accepted = BatchParts(spark, f"{sink}/requests", ACCEPTED_REQUESTS, sort_by="run_id")
    launch_parts = BatchParts(spark, f"{sink}/launches", LAUNCHES, sort_by="run_id")
    digests = BatchParts(spark, f"{sink}/digests", LOG_DIGEST, sort_by="run_id")
    finals = BatchParts(spark, f"{sink}/finals", FIRST_FINALS, sort_by="run_id")
    ledger = BatchParts(spark, f"{sink}/ledger", LEDGER_CHANGES)
    quarantine = BatchParts(spark, f"{sink}/quarantine", QUARANTINE)
    undecodable = BatchParts(
        spark,
        f"{sink}/undecodable",
        StructType().add("path", StringType()).add("run_id", LongType()).add("length", LongType()),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            update(batch, batch_id)
        finally:
            batch.unpersist()

    def update(batch: DataFrame, batch_id: int) -> None:
        new = _by_kind(batch)
        bad = classify_request_records(new["request_records"]).where(F.col("reason").isNotNull())
        quarantine.write(bad.select(*QUARANTINE.fieldNames()), batch_id)
        new_logs = decode_logs(new["log_files"], require_run_id=False)
        undecodable.write(new_logs.where(~F.col("decode_ok")), batch_id)
        new_logs = new_logs.where(F.col("run_id").isNotNull())

        accepted.write(parse_requests(new["request_records"], keep_sent_name=True), batch_id)
        launch_parts.write(new["launches"], batch_id)
        digests.write(run_ops.log_digest(new_logs), batch_id)
        finals.write(first_finals(new["state_changes"]), batch_id)

        per_run = (accepted, launch_parts, digests, finals)
        landed = [parts.read(before=batch_id + 1, since=batch_id).select("run_id") for parts in per_run]
        touched = reduce(DataFrame.unionByName, landed).distinct()
        nearby = near(touched, "run_id")
        kept = [
            parts.read(before=batch_id + 1).where(nearby).join(touched, "run_id", "left_semi").drop(BATCH_ID)
            for parts in per_run
        ]
        ledger.write(run_rows(first_landed(kept[0]), *kept[1:]), batch_id)
        if compact_every:
            accepted.compact(batch_id, compact_every, first_landed)
            for parts in (launch_parts, digests, finals):
                parts.compact(batch_id, compact_every)
            ledger.compact(batch_id, compact_every, _live_rows)

    return _start(_one_stream(inputs), handle, _checkpoint(spark, checkpoint, "job_ledger"), trigger)


def run_rows(requests: DataFrame, launches: DataFrame, digests: DataFrame, finals: DataFrame) -> DataFrame:
    """The ledger row that each requested and launched run now makes, or that it makes none."""
    runs = run_ops.run_facts(run_ops.resolve_job_key(requests), launches, merge_first_finals(finals))
    writes = run_ops.run_writes(runs, digests)
    row = F.struct("log_content", "job_status", "application_id", "phase")
    last = writes.groupBy("run_id").agg(F.max_by(row, F.col("phase")).alias("w"))
    logs = digests.select("run_id", F.col("decode_ok").alias("readable"))
    firm = ~F.col("launch_error") | F.coalesce(F.col("readable"), F.lit(False))
    return runs.join(logs, "run_id", "left").join(last, "run_id", "left").select(
        ledger_ops.KEY, "run_id", "w.*", firm.alias("firm"), F.col("w").isNull().alias("withdrawn")
    )


def _latest_runs(rows: DataFrame) -> DataFrame:
    """Per work order, the row of its latest run, as its latest batch left it."""
    values = [name for name in rows.columns if name != ledger_ops.KEY]
    latest = F.max_by(F.struct(*values), F.struct("run_id", BATCH_ID))
    return rows.groupBy(ledger_ops.KEY).agg(latest.alias("r")).select(ledger_ops.KEY, "r.*")


def _live_rows(changes: DataFrame) -> DataFrame:
    """What later batches may still need: the last firm row per work order, others, and withdrawals."""
    return _latest_runs(changes.where("firm")).unionByName(changes.where("not firm"))


def read_job_ledger(spark: SparkSession, sink: str) -> DataFrame:
    """The ledger of a ``job_ledger_stream`` sink, merged over its initial content."""
    changes = BatchParts(spark, f"{sink}/ledger", LEDGER_CHANGES).read()
    withdrawn = changes.where("withdrawn").select("run_id").distinct()
    current = _latest_runs(changes.where("not withdrawn").join(withdrawn, "run_id", "left_anti"))
    return ledger_ops.upsert_ledger(current, read_initial(spark, f"{sink}/ledger", LEDGER))


# --- how far the ledger trails what lands ------------------------------------

RUN_DAYS = (
    StructType()
    .add("run_id", LongType())
    .add("day", DateType())
    .add("requested", BooleanType())
    .add("launched_at", TimestampType())
    .add("launch_error", BooleanType())
    .add("readable", BooleanType())
    .add("final", StructType().add("seq", LongType()).add("at", TimestampType()))
)
LAGS = StructType().add("day", DateType()).add("landed_at", TimestampType()).add("newest_write_at", TimestampType())


def ledger_lag_stream(
    inputs: dict[str, DataFrame],
    sink: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep, for each day, how far the newest ledger write trails the rows that landed by then.

    ``inputs`` are those of ``job_ledger_stream``. What landed for each run on each day is kept
    under ``<sink>/runs``, and every batch writes a new version of the daily table under
    ``<sink>/days``. A batch looks up only the runs it touched. All runs are read again only if one
    of these held a day's newest write and has lost it. Days come from landing times, so the table
    does not depend on how rows are dealt to batches, on their order, or on restarts.
    """
    spark = next(iter(inputs.values())).sparkSession
    runs = BatchParts(spark, f"{sink}/runs", RUN_DAYS, sort_by="run_id")
    lags = BatchParts(spark, f"{sink}/days", LAGS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            update(_by_kind(batch), batch_id)
        finally:
            batch.unpersist()

    def update(new: dict[str, DataFrame], batch_id: int) -> None:
        runs.write(freshness.run_days(new), batch_id)
        touched = runs.read(before=batch_id + 1, since=batch_id).select("run_id").distinct()
        after = runs.read(before=batch_id + 1).where(near(touched, "run_id")).join(touched, "run_id", "left_semi")
        before = after.where(F.col(BATCH_ID) < batch_id)

        earlier = lags.latest(before=batch_id).withColumn("held", F.struct("newest_write_at")).drop("newest_write_at")
        days = earlier.unionByName(freshness.landing_days(new), allowMissingColumns=True)
        days = days.groupBy("day").agg(F.max("landed_at").alias("landed_at"), F.max("held").alias("held")).persist()
        newest = freshness.update_newest(days, before, after).persist()
        try:
            if not newest.where("fallen").isEmpty():
                lags.write(days.join(freshness.newest_writes(runs.read(before=batch_id + 1), days), "day"), batch_id)
            else:
                lags.write(days.join(newest, "day"), batch_id)
        finally:
            newest.unpersist()
            days.unpersist()
        if compact_every:
            runs.compact(batch_id, compact_every)

    return _start(_one_stream(inputs), handle, _checkpoint(spark, checkpoint, "ledger_lag"), trigger)


def read_ledger_lag(spark: SparkSession, sink: str) -> DataFrame:
    """(day, landed_at, newest_write_at, lag_seconds) of a ``ledger_lag_stream`` sink.

    The lag is null on days before the first write and negative where clocks disagree.
    """
    lag = seconds_between(F.col("newest_write_at"), F.col("landed_at"))
    return BatchParts(spark, f"{sink}/days", LAGS).latest().withColumn("lag_seconds", lag)
