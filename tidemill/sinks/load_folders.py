"""Directory layout, visibility, compaction planning and retention for the loads of a folder table."""

from __future__ import annotations

import re
import time
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import SparkSession

from tidemill.session import retention_seconds
from tidemill.storage import Location

_PART_NAME_PATTERN = re.compile(r"loads-(\d+)-(\d+)-try(\d+)")
_BLOCK_NAME_PATTERN = re.compile(r"block-(\d+)-(\d+)")


class Part(NamedTuple):
    """The folder of one write attempt for loads ``first`` through ``last``, under the block path ``home``."""

    first: int
    last: int
    attempt: int
    home: str

    @property
    def name(self) -> str:
        return f"{self.home}loads-{self.first:09d}-{self.last:09d}-try{self.attempt}"

    def replaces(self, other: Part) -> bool:
        if (self.first, self.last) == (other.first, other.last):
            return self.attempt > other.attempt
        return self.first <= other.first and other.last <= self.last


class LoadFolders:
    """Nests loads in blocks of the given ``spans``, so directory listings stay small as the table grows.

    The first block of each span needs no folder. A compacted part is stored next to the block folder it
    replaces, which reads then no longer traverse.
    """

    def __init__(self, spark: SparkSession, path: str, spans: Sequence[int]):
        self._spark = spark
        self._path = path
        self._spans = spans
        self._root = Location(spark, path)
        self._gathered_until = dict.fromkeys(spans, 0)
        self._known_complete: set[Part] = set()
        self._own_parts: list[Part] = []
        self._own_blocks: set[str] = set()
        self._replaced: deque[tuple[float, Part]] = deque()

    def current(self, before: int | None = None, since: int = 0) -> list[Part]:
        """Return committed parts covering each load once, preferring the widest range, then the latest attempt."""
        selected: list[Part] = []
        for part in sorted(
            self._usable("", before, since),
            key=lambda p: (p.first, -p.last, -p.attempt),
        ):
            if not selected or part.first > selected[-1].last:
                selected.append(part)
            elif part.last > selected[-1].last:
                raise RuntimeError(
                    f"{self._path} was compacted while its job gathered it; remove {selected[-1].name}"
                )
        return selected

    def superseded(self) -> list[Part]:
        current_parts = self.current()
        return [
            part
            for part in sorted(self._everything(""))
            if any(newer.replaces(part) for newer in current_parts)
        ]

    def new_part(self, first_load: int, last_load: int, gathers: int = 0) -> Part:
        """Allocate a part in the innermost block that covers these loads and has a span greater than ``gathers``."""
        prefix = ""
        for span in sorted(self._spans, reverse=True):
            block_start = first_load - first_load % span
            if span > gathers and 0 < block_start and last_load < block_start + span:
                prefix += f"block-{block_start:09d}-{block_start + span - 1:09d}/"
                if not self._root.holds(prefix):
                    self._own_blocks.add(prefix)
        attempts = [
            part.attempt
            for part in self._list(prefix)[0]
            if (part.first, part.last) == (first_load, last_load)
        ]
        return Part(first_load, last_load, max(attempts, default=0) + 1, prefix)

    def completed(self, part: Part) -> None:
        self._replaced.extend(
            (time.monotonic(), existing)
            for existing in self._own_parts
            if part.replaces(existing)
        )
        self._own_parts = [
            *(existing for existing in self._own_parts if not part.replaces(existing)),
            part,
        ]

    def due_for_gathering(self, load: int) -> Iterator[tuple[list[Part], Part]]:
        """Yield the source parts and the compaction target for each block that ended before ``load``."""
        for span in self._spans:
            if (block_start := load - load % span) > self._gathered_until[span]:
                recent_parts = self.current(
                    block_start, since=self._gathered_until[span]
                )
                single_block_parts = (
                    part
                    for part in recent_parts
                    if part.first // span == part.last // span
                )
                for _, block in groupby(
                    single_block_parts, key=lambda part, span=span: part.first // span
                ):
                    if len(parts := list(block)) > 1:
                        yield parts, self.new_part(
                            parts[0].first, parts[-1].last, gathers=span
                        )
                self._gathered_until[span] = block_start

    def retire(self) -> None:
        """Delete folders this writer created and superseded, after a retention period that lets readers finish."""
        while self._replaced and time.monotonic() - self._replaced[0][
            0
        ] >= retention_seconds(self._spark):
            _, part = self._replaced.popleft()
            self._root.remove(part.name)
            self._known_complete.discard(part)
            prefix = part.home
            while (
                prefix in self._own_blocks
                and not Location(self._spark, f"{self._path}/{prefix}").names()
            ):
                self._root.remove(prefix)
                self._own_blocks.remove(prefix)
                prefix = prefix[: prefix.rfind("/", 0, -1) + 1]

    def _usable(self, prefix: str, before: int | None, since: int) -> Iterator[Part]:
        parts, blocks = self._list(prefix)
        parts = [
            p
            for p in parts
            if since <= p.last
            and (before is None or p.last < before)
            and self._is_complete(p)
        ]
        yield from parts
        for block, (first, last) in blocks.items():
            is_superseded = any(
                first <= p.first <= p.last <= last or p.first <= first <= last <= p.last
                for p in parts
            )
            if since <= last and not is_superseded:
                yield from self._usable(block, before, since)

    def _everything(self, prefix: str) -> Iterator[Part]:
        parts, blocks = self._list(prefix)
        yield from parts
        for block in blocks:
            yield from self._everything(block)

    def _list(self, prefix: str) -> tuple[list[Part], dict[str, tuple[int, int]]]:
        names = Location(self._spark, f"{self._path}/{prefix}").names()
        parts = [
            Part(*map(int, match.groups()), prefix)
            for match in map(_PART_NAME_PATTERN.fullmatch, names)
            if match
        ]
        block_matches = filter(None, map(_BLOCK_NAME_PATTERN.fullmatch, names))
        return parts, {
            f"{prefix}{match[0]}/": (int(match[1]), int(match[2]))
            for match in block_matches
        }

    def _is_complete(self, part: Part) -> bool:
        if part not in self._known_complete and self._root.holds(
            f"{part.name}/_SUCCESS"
        ):
            self._known_complete.add(part)
        return part in self._known_complete
