"""The model call: one chat completion per row, run inside Spark tasks.

``complete_chat`` is a narrow ``mapInArrow`` step. Each task builds one backend
from a picklable factory and calls it for every row of its partition, in order,
or, for an unpaced run with ``concurrency`` above one, with that many calls in
flight on a thread pool (results keep row order).
Input columns pass through untouched as Arrow arrays; the step appends the
reply text, an outcome status and a small call log (attempts, start time,
latency, error text).

Paid calls must happen once per row. A ``mapInArrow`` step is evaluated once
per action, never per consumer, but Spark re-runs it for a second action, for
range sampling before a global sort, and for task retries. Callers therefore
write replies to storage once and derive everything else from the stored copy
(see ``headwise.sources.store``). With a ``journal`` each task also saves every
reply as it arrives, and a retried task repeats only the calls in flight.

Pacing (``rate_per_second``) holds the whole job, across all parallel tasks, to
a shared request budget. Call slots lie on one clock-aligned grid: slot ``m``
starts at ``t0 + m / rate`` and belongs to task index ``m mod P``. A task only
calls at its own slots, so calls started in any first ``t`` seconds number at
most ``rate * t + 1``, whatever the number of tasks or chunk jobs.
"""

from __future__ import annotations

import heapq
import math
import time
import warnings
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from headwise.backends import BackendFactory
from headwise.runtime import ship_code
from headwise.sources.journal import Journal, TaskJournal

CALL_COLUMNS = T.StructType(
    [
        T.StructField("reply", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("n_choices", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)


#: A task sets aside at most so many rows for a retry; with more, it waits for them first.
MOST_SET_ASIDE = 10_000


@dataclass(frozen=True)
class CallPolicy:
    """How calls are spaced and retried.

    ``rate_per_second`` is the budget for the whole job (None: unpaced).
    ``slots`` is the number of parallel tasks sharing it. ``error_pause`` is the
    least time between a raising call and the next call of the same task.
    ``max_attempts`` counts the first call; only raising calls are retried, each
    at least ``retry_delay`` seconds (default: ``error_pause``) after the
    attempt before it. The task keeps calling other rows while a retry waits.
    ``concurrency`` lets an unpaced task keep that many calls in flight on a
    thread pool, since a call mostly waits on the network; the backend must
    then be safe to share between threads.
    """

    rate_per_second: float | None = None
    slots: int = 1
    error_pause: float = 0.0
    max_attempts: int = 1
    start_time: float | None = None
    retry_delay: float | None = None
    concurrency: int = 1

    @property
    def threaded(self) -> bool:
        """Whether a task may have several calls in flight.

        Only unpaced runs without a per-task error pause are: a budget slot
        and a pause both belong to the task, so paced tasks call one at a time.
        """
        return self.concurrency > 1 and not self.rate_per_second and not self.error_pause

    @property
    def retry_wait(self) -> float:
        return self.error_pause if self.retry_delay is None else self.retry_delay


class _Pacer:
    def __init__(self, policy: CallPolicy, slot_index: int, clock, sleep):
        self.policy = policy
        self.slot_index = slot_index % max(policy.slots, 1)
        self.clock = clock
        self.sleep = sleep
        self.not_before = 0.0
        self.last_slot = -math.inf
        self.t0 = policy.start_time if policy.start_time is not None else clock()

    def _next_slot(self, earliest: float) -> float:
        rate, p = self.policy.rate_per_second, max(self.policy.slots, 1)
        period = p / rate
        first = self.t0 + self.slot_index / rate
        k = max(0, math.ceil((earliest - first) / period - 1e-9))
        slot = first + k * period
        while slot <= self.last_slot:
            slot += period
        return slot

    def wait_turn(self) -> float:
        """Block until this task may start its next call; return the start time."""
        now = self.clock()
        earliest = max(now, self.not_before)
        if self.policy.rate_per_second:
            start = self._next_slot(earliest)
            self.last_slot = start
        else:
            start = earliest
        if start > now:
            self.sleep(start - now)
        return max(start, self.clock())

    def after_error(self) -> None:
        self.not_before = self.clock() + self.policy.error_pause


def _call_once(backend, model: str, messages) -> tuple[str | None, str, str | None, int | None]:
    try:
        choices = backend.complete(model, messages)
    except Exception as exc:  # any failure of a call affects only its own row
        return None, "call_error", f"{type(exc).__name__}: {exc}", None
    if not choices:
        return None, "empty_response", None, 0
    first = choices[0]
    if first is None:
        return None, "parse_error", None, len(choices)
    return str(first), "ok", None, len(choices)


def _messages_of(value) -> list[dict]:
    return [{"role": m["role"], "content": m["content"]} for m in value]


def _partition_caller(
    backend_factory: BackendFactory,
    model: str,
    messages_col: str,
    policy: CallPolicy,
    clock: Callable[[], float],
    sleep: Callable[[float], None],
    journal: Journal | None = None,
):
    def call_with_retries(backend, value) -> tuple:
        """One row on a worker thread: its attempts, each retry after ``retry_wait``."""
        attempts = 0
        while True:
            start = clock()
            reply, status, err, nc = _call_once(backend, model, _messages_of(value))
            end = clock()
            attempts += 1
            if status == "call_error" and attempts < policy.max_attempts:
                sleep(policy.retry_wait)
                continue
            latency = None if status == "call_error" else int(round((end - start) * 1000))
            return reply, status, attempts, err, nc, int(start * 1_000_000), latency

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        slot = ctx.partitionId() if ctx is not None else 0
        backend = backend_factory()
        pacer = _Pacer(policy, slot, clock, sleep)
        pool = ThreadPoolExecutor(max_workers=policy.concurrency) if policy.threaded else None
        saved = journal.task(slot) if journal is not None else None
        try:
            if pool is not None or policy.max_attempts == 1:
                for batch in batches:
                    yield call_batch(batch, backend, pacer, pool, saved)[0]
                return
            # Rows that wait for a retry join the next batch, so a task waits only after its last one.
            batch, retries = next(batches, None), []
            while batch is not None:
                following = next(batches, None)
                out, waiting, retries = call_batch(batch, backend, pacer, pool, saved, retries, following is None)
                yield out
                if retries:
                    following = pa.Table.from_batches([waiting, following]).combine_chunks().to_batches()[0]
                batch = following
        finally:
            if pool is not None:
                pool.shutdown(wait=True)
            if saved is not None:
                saved.close()

    def call_batch(
        batch: pa.RecordBatch, backend, pacer, pool, saved: TaskJournal | None,
        retries: Sequence[tuple[float, int]] = (), last: bool = True,
    ) -> tuple[pa.RecordBatch, pa.RecordBatch | None, list[tuple[float, int]]]:
        """The answered rows of a batch, then the rows still waiting for a retry.

        ``retries`` tells when each of the batch's first rows may be called again, and how many
        attempts it has had. The last batch waits for all its rows.
        """
        msgs = batch.column(batch.schema.get_field_index(messages_col)).to_pylist()
        n = len(msgs)
        ids = batch.column(batch.schema.get_field_index(journal.id_column)).to_pylist() if saved is not None else None
        replies: list = [None] * n
        statuses: list = [None] * n
        attempts = [done for _, done in retries] + [0] * (n - len(retries))
        errors: list = [None] * n
        n_choices: list = [None] * n
        started: list = [None] * n
        latencies: list = [None] * n
        retry_heap = [(ready_at, i) for i, (ready_at, _) in enumerate(retries)]
        heapq.heapify(retry_heap)
        if pool is not None:

            def answer(i: int) -> tuple:
                if saved is None:
                    return call_with_retries(backend, msgs[i])
                out = saved.answer(ids[i])
                if out is None:
                    out = call_with_retries(backend, msgs[i])
                    saved.save(ids[i], out)
                return out

            rows = [i for i in range(n) if msgs[i] is not None]
            for i, out in zip(rows, pool.map(answer, rows)):
                replies[i], statuses[i], attempts[i], errors[i], n_choices[i], started[i], latencies[i] = out
        else:
            # Rows whose call raised wait in a heap until their pause is over, while the
            # task keeps calling fresh rows, so a retry pause never idles the task.
            fresh = iter(range(len(retries), n))
            pending_fresh = True
            while True:
                now = clock()
                wait = not pending_fresh and (last or len(retry_heap) > MOST_SET_ASIDE)
                if retry_heap and (retry_heap[0][0] <= now or wait):
                    ready_at, i = heapq.heappop(retry_heap)
                    if ready_at > now:
                        sleep(ready_at - now)
                else:
                    i = next(fresh, None) if pending_fresh else None
                    if i is None:
                        if pending_fresh and retry_heap:
                            pending_fresh = False
                            continue
                        break
                    if msgs[i] is None:
                        statuses[i] = None
                        continue
                    out = saved.answer(ids[i]) if saved is not None else None
                    if out is not None:
                        replies[i], statuses[i], attempts[i], errors[i], n_choices[i], started[i], latencies[i] = out
                        continue
                start = pacer.wait_turn()
                reply, status, err, nc = _call_once(backend, model, _messages_of(msgs[i]))
                end = clock()
                attempts[i] += 1
                replies[i], statuses[i], errors[i], n_choices[i] = reply, status, err, nc
                started[i] = int(start * 1_000_000)
                latencies[i] = None if status == "call_error" else int(round((end - start) * 1000))
                if status == "call_error":
                    pacer.after_error()
                    if attempts[i] < policy.max_attempts:
                        heapq.heappush(retry_heap, (end + policy.retry_wait, i))
                        continue
                if saved is not None:
                    saved.save(ids[i], (reply, status, attempts[i], err, nc, started[i], latencies[i]))
        extra = [
            pa.array(replies, pa.string()),
            pa.array(statuses, pa.string()),
            pa.array(attempts, pa.int32()),
            pa.array(errors, pa.string()),
            pa.array(n_choices, pa.int32()),
            pa.array(started, pa.timestamp("us", tz="UTC")),
            pa.array(latencies, pa.int32()),
        ]
        out = pa.RecordBatch.from_arrays(
            list(batch.columns) + extra,
            names=list(batch.schema.names) + [f.name for f in CALL_COLUMNS.fields],
        )
        if not retry_heap:
            return out, None, []
        waiting = {i: (ready_at, attempts[i]) for ready_at, i in sorted(retry_heap)}
        answered = pa.array([i for i in range(n) if i not in waiting], pa.int64())
        return out.take(answered), batch.take(pa.array(list(waiting), pa.int64())), list(waiting.values())

    return run


def complete_chat(
    df: DataFrame,
    backend_factory: BackendFactory,
    model: str,
    messages_col: str = "messages",
    policy: CallPolicy = CallPolicy(),
    clock: Callable[[], float] = time.time,
    sleep: Callable[[float], None] = time.sleep,
    journal: Journal | None = None,
) -> DataFrame:
    """Call the model once per row with the row's messages; append reply columns.

    Rows with null messages are not called (status null). Filter incomplete rows
    out before this step: Spark does not push a later filter below it. With a
    ``journal`` every reply is saved as it arrives, under the row's id column.
    """
    ship_code()
    if df.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        warnings.warn(
            "spark.speculation is on: a speculative copy of a call task calls the model again "
            "for its rows; only one copy's results are committed, but both are paid for",
            stacklevel=2,
        )
    clash = [f.name for f in CALL_COLUMNS.fields if f.name in df.columns]
    if clash:
        df = df.drop(*clash)
    schema = T.StructType(list(df.schema.fields) + list(CALL_COLUMNS.fields))
    return df.mapInArrow(
        _partition_caller(backend_factory, model, messages_col, policy, clock, sleep, journal), schema
    )


def paced_completion(
    df: DataFrame,
    backend_factory: BackendFactory,
    model: str,
    rate_per_second: float | None,
    error_pause: float,
    partitions: int,
    messages_col: str = "messages",
    max_attempts: int = 1,
    clock: Callable[[], float] = time.time,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """``complete_chat`` held to a job-wide budget of ``rate_per_second`` calls.

    The rows are spread over ``partitions`` tasks by a round-robin shuffle, so a
    hot source or a skewed input file cannot pin the calls on one task. Each task
    takes every ``partitions``-th slot of the shared grid.
    """
    policy = CallPolicy(
        rate_per_second=rate_per_second,
        slots=partitions,
        error_pause=error_pause,
        max_attempts=max_attempts,
        start_time=clock(),
    )
    return complete_chat(
        df.repartition(partitions), backend_factory, model, messages_col, policy, clock, sleep
    )
