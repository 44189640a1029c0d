"""Response events of a live agent log, with the state of each request kept by the stream.

Rows wait for earlier ones of their request. A gap that stays open for ``patience`` is given up. Each batch
reads only its own rows and the small state of their requests, never earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from chemtide.operators.responses import EVENT_SCHEMA, ROW_COLUMNS, ResponseFeed, event_frame, log_rows
from chemtide.session import run_folder
from chemtide.sources.tables import read_table, write_table
from chemtide.streaming.jobs import read_stream
from chemtide.streaming.merge import run_append

PATIENCE_MS = 10 * 60 * 1000
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
PARTITIONS = "spark.sql.shuffle.partitions"
#: Most partitions of the kept state, unless there are more cores. Each task reports metrics of every partition to the
#: driver, so that traffic grows with the square of their number. Batches are bounded in size, so a longer log needs
#: no more of them.
STATE_PARTITIONS = 64
#: Mode of a row that says that its request is over.
END = "end"
_ROWS = "request_id string, seq long, ts double, mode string, messages string"


def _follow(patience_ms: int):
    def run(key, frames, state):
        feed = ResponseFeed(key[0], state.get[0] if state.exists else None)
        over = state.hasTimedOut
        for frame in frames:
            for _, seq, at, mode, messages in frame[ROW_COLUMNS].itertuples(index=False, name=None):
                if mode == END:
                    over = True
                else:
                    feed.wait(int(seq), at, mode, messages)
        feed.release(past_gaps=over)
        state.update((feed.kept(),))
        if feed.data["waiting"]:
            state.setTimeoutDuration(patience_ms)
        if feed.events:
            yield event_frame(feed.events)
    return run


def follow_responses(rows: DataFrame, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """Response events of a stream of ``log_rows``, in the order of each request's ``seq``."""
    return rows.groupBy("request_id").applyInPandasWithState(
        _follow(patience_ms), EVENT_SCHEMA, "feed string", "append", GroupStateTimeout.ProcessingTimeTimeout)


def stream_response_events(spark: SparkSession, data_dir: str, work_dir: str | None = None, ended: bool = True,
                           patience_ms: int = PATIENCE_MS) -> DataFrame:
    """All response events so far of the agent log, read as a stream up to the end of its input.

    A later start with the same ``work_dir`` goes on from there. With ``ended`` no more rows will come: each
    request gets an end row, which releases what still waits behind lost rows.
    """
    base = work_dir or run_folder(spark, "stream_response_events")
    ends = f"{base}/ends"
    write_table(spark.createDataFrame([], _ROWS), ends, mode="append")
    rows = log_rows(read_stream(spark, data_dir, "agent_log")).unionByName(spark.readStream.schema(_ROWS).parquet(ends))

    def run() -> None:
        before = {name: spark.conf.get(name) for name in (EMPTY_BATCHES, PARTITIONS)}
        # With batches that hold no rows, a stream with timeouts would go on after the end of its input.
        spark.conf.set(EMPTY_BATCHES, "false")
        spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]),
                                       max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
        try:
            run_append(follow_responses(rows, patience_ms), lambda batch, _: batch, f"{base}/events",
                       f"{base}/_checkpoint")
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)

    run()
    if ended:
        requests = read_table(spark, data_dir, "agent_log").select("request_id").distinct()
        write_table(requests.select("request_id", *[F.lit(v).cast(t).alias(c) for c, t, v in (
            ("seq", "long", 0), ("ts", "double", 0), ("mode", "string", END), ("messages", "string", "[]"))]),
            ends, mode="append")
        run()
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{base}/events").drop("batch")
