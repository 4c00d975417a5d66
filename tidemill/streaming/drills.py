"""Fault injection for recovery testing: fail a job at a chosen write, then restart it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tidemill.sinks.base import Sink
from tidemill.sources.replay import Replay
from tidemill.streaming.job import StreamJob


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery test."""


class FaultInjectingSink(Sink):
    """Raises just before every write to ``sink``, or just after it if ``after_write`` is set."""

    def __init__(self, sink: Sink, *, after_write: bool):
        self._sink = sink
        self._after_write = after_write
        self.merges_loads = sink.merges_loads
        self.has_crashed = False

    def write(self, df: DataFrame, load: int) -> None:
        if self._after_write:
            self._sink.write(df, load)
        self.has_crashed = True
        raise InjectedFailure(f"recovery drill: planned crash in trigger {load}")

    def has_loads(self) -> bool:
        return self._sink.has_loads()


def crash_and_recover(
    job_factory: Callable[[Sink], StreamJob],
    sink: Sink,
    replay: Replay,
    *,
    after_write: bool,
) -> bool:
    """Process the first chunk of a replay, fail at ``sink`` during the second, then restart and finish.

    ``job_factory`` must build a new job for the given sink, always in the same directory, so that the
    restart relies only on persisted state. Returns whether the failure was injected, which does not
    happen if the second chunk produces no write to the sink.
    """
    replay.deliver()
    job_factory(sink).drain(replay.stream())

    replay.deliver()
    failing_sink = FaultInjectingSink(sink, after_write=after_write)
    try:
        job_factory(failing_sink).drain(replay.stream())
    except StreamingQueryException:
        if not failing_sink.has_crashed:
            raise

    while replay.deliver():
        pass
    job_factory(sink).drain(replay.stream())
    return failing_sink.has_crashed
