"""Continuous feedback intake: validation, the per-client limit with state, and the stored table.

The limit is decided in ``received_at`` order although rows may arrive up to
``lateness`` out of order.  ``applyInPandasWithState`` keeps, per client key,
the rows not yet decided and the admitted times of the last 60 seconds
before them.  Rows are decided once the event-time watermark (latest time
seen minus ``lateness``) has passed them, so a late row is still judged
against the rows of its own time, and a decision, once written, is final.
An event-time timeout wakes keys that receive no new rows and expires their
state 60 seconds after their last admission.

Each micro-batch adds its admitted rows and its decisions in one step (see
``parts``).  Rows still inside the lateness horizon when a run stops are
decided by ``flush_undecided`` for the time being; such a row stays visible
until the stream itself decides it, and goes in the step that brings the final
decision, so no reader sees it twice.

Clients are told apart by digests that are keyed with a secret of the job.  It
lies in the checkpoint, and addresses are stored nowhere.
"""

from __future__ import annotations

import json
import secrets
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from velostat import LOCAL_TZ
from velostat.functions.localtime import local_date
from velostat.operators.feedback import WINDOW_MICROS, admit_in_order, client_key, rate_limit, validate_feedback
from velostat.schemas import FEEDBACK_LOG
from velostat.session import run_dir
from velostat.sources.tables import read_table
from velostat.streaming.common import run_available_now, stream_table
from velostat.streaming.parts import PartTable, Version

STORED = "timestamp timestamp, thumb string, text string, local_date date"
UNDECIDED = f"{STORED}, _key string, _t bigint"
DECIDED = "_key string, _t bigint, admitted boolean"
_DAYS = ("year", "month", "local_date")
DECISIONS = "_key string, _t bigint, thumb string, text string, admitted boolean"
STATE = "pending string, admitted array<bigint>"


def _order(row):
    t, thumb, text = row
    return (t, text is not None, text or "", thumb is not None, thumb or "")


def _decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs() * 1000
    if state.exists:
        pending_text, kept = state.get
        pending = [tuple(r) for r in json.loads(pending_text)]
        admitted = deque(kept)
    else:
        pending, admitted = [], deque()
    for pdf in batches:
        pending.extend(zip(pdf["_t"].tolist(), pdf["thumb"].tolist(), pdf["text"].tolist()))
    pending.sort(key=_order)
    ready = [r for r in pending if r[0] < watermark]
    rest = [r for r in pending if r[0] >= watermark]
    decided = admit_in_order([r[0] for r in ready], admitted)
    while admitted and watermark - admitted[0] >= WINDOW_MICROS:
        admitted.popleft()
    if rest or admitted:
        state.update((json.dumps(rest), list(admitted)))
        wake = rest[0][0] // 1000 if rest else (admitted[-1] + WINDOW_MICROS) // 1000
        state.setTimeoutTimestamp(max(wake, watermark // 1000 + 1))
    else:
        state.remove()
    yield pd.DataFrame(
        {
            "_key": [key[0]] * len(ready),
            "_t": [r[0] for r in ready],
            "thumb": [r[1] for r in ready],
            "text": [r[2] for r in ready],
            "admitted": decided.tolist(),
        },
        columns=["_key", "_t", "thumb", "text", "admitted"],
    )


def job_secret(spark: SparkSession, checkpoint: str) -> str:
    """The secret kept in a checkpoint folder, made on first use."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/client-secret")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, False)
        out.write(bytearray(secrets.token_hex(32).encode()))
        out.close()
    return spark.read.text(str(path)).first()[0]


def _client_digest(secret: str) -> Column:
    return F.sha2(F.concat(F.lit(secret), client_key("client_ip")), 256).alias("_key")


def limited_stream(events: DataFrame, secret: str, lateness: str = "2 hours") -> DataFrame:
    """Final limit decisions of a stream of feedback events (validated rows only)."""
    ok = validate_feedback(events).where(F.col("accepted"))
    keyed = ok.withWatermark("received_at", lateness).select(
        "received_at", _client_digest(secret), F.unix_micros("received_at").alias("_t"), "thumb", "text"
    )
    return keyed.groupBy("_key").applyInPandasWithState(
        _decide, DECISIONS, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", F.year("local_date")).withColumn("month", F.month("local_date"))


def _recent_decisions(decided: DataFrame) -> DataFrame:
    """What later decisions need of earlier ones: each client's last, and those of the minute before it."""
    last = F.max("_t").over(Window.partitionBy("_key"))
    return decided.withColumn("_last", last).where(F.col("_t") > F.col("_last") - WINDOW_MICROS).drop("_last")


def start_feedback(events: DataFrame, table: str, checkpoint: str, tz: str = LOCAL_TZ, lateness: str = "2 hours",
                   trigger: dict | None = None) -> StreamingQuery:
    """Validate, limit and store a stream of feedback events."""
    spark = events.sparkSession
    parts = PartTable(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = parts.latest()
        if batch_id <= seen.batch:
            return  # stored before a restart
        ts = F.timestamp_micros("_t")
        batch = batch.persist()
        decided = parts.write(batch.select("_key", "_t", "admitted"), "decisions")
        final = batch.where(F.col("admitted")).select(ts.alias("timestamp"), "thumb", "text", local_date(ts, tz).alias("local_date"))
        stored = parts.write(_by_day(final), "rows", partition_by=_DAYS)
        batch.unpersist()
        still_open = []
        if seen.of("undecided"):
            now_decided = parts.read(Version(parts={"decisions": [decided]}), "decisions", DECIDED).select("_key", "_t").distinct()
            left = parts.read(seen, "undecided", UNDECIDED).join(now_decided, ["_key", "_t"], "left_anti")
            still_open = [parts.write(left, "undecided")]
        now = Version(parts={"rows": [*seen.of("rows"), stored], "decisions": [*seen.of("decisions"), decided]})
        parts.publish(seen, batch_id, {
            "rows": parts.merged(now, "rows", STORED, _by_day, _DAYS),
            "decisions": parts.merged(now, "decisions", DECIDED, _recent_decisions),
            "undecided": still_open,
        })

    writer = limited_stream(events, job_secret(spark, checkpoint), lateness).writeStream.outputMode("append").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start() if trigger else run_available_now(writer)


def flush_undecided(spark: SparkSession, events: DataFrame, table: str, checkpoint: str, tz: str = LOCAL_TZ) -> None:
    """Decide, for the time being, the rows that the stopped stream has not decided yet.

    Per client these are the rows after its last decision; the admitted rows of
    the 60 seconds before that seed the limit.
    """
    parts = PartTable(spark, table)
    seen = parts.latest()
    log = parts.read(seen, "decisions", DECIDED)
    until = log.groupBy("_key").agg(F.max("_t").alias("_until"))
    ok = validate_feedback(events).where(F.col("accepted")).select(
        "received_at", "thumb", "text", _client_digest(job_secret(spark, checkpoint)), F.unix_micros("received_at").alias("_t")
    )
    tail = ok.join(until, "_key", "left").where(F.col("_until").isNull() | (F.col("_t") > F.col("_until")))
    nothing = F.lit(None).cast("string")
    seeds = log.where(F.col("admitted")).join(until, "_key").where(F.col("_t") > F.col("_until") - WINDOW_MICROS).select(
        F.timestamp_micros("_t").alias("received_at"), nothing.alias("thumb"), nothing.alias("text"), "_key", F.lit(True).alias("_seed")
    )
    rows = tail.select("received_at", "thumb", "text", "_key", F.lit(False).alias("_seed")).unionByName(seeds)
    # The limit returns a row's client address, so the digest travels in its place.
    decided = rate_limit(rows.withColumn("client_ip", F.col("_key")), seeded=True)
    stored = decided.where(F.col("admitted") & ~F.col("_seed")).select(
        F.col("received_at").alias("timestamp"), "thumb", "text", local_date("received_at", tz).alias("local_date"),
        F.col("client_ip").alias("_key"), F.unix_micros("received_at").alias("_t"),
    )
    parts.publish(seen, seen.batch, {**seen.parts, "undecided": [parts.write(stored, "undecided")]})


def read_feedback(spark: SparkSession, table: str) -> DataFrame:
    """The stored feedback, as of one moment: finally admitted rows and those admitted for the time being."""
    parts = PartTable(spark, table)
    version = parts.latest()
    columns = [*FEEDBACK_LOG.fieldNames(), "local_date"]
    return parts.read(version, "rows", STORED).select(*columns).unionByName(parts.read(version, "undecided", UNDECIDED).select(*columns))


def stream_feedback(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Run the feedback stream over the landed submissions, flush the undecided tail, return the stored table."""
    root = run_dir(spark, "stream_feedback")
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"
    start_feedback(stream_table(spark, data_dir, "feedback_events"), table, checkpoint, tz)
    flush_undecided(spark, read_table(spark, data_dir, "feedback_events"), table, checkpoint, tz)
    return read_feedback(spark, table)
