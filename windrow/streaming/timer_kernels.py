"""What the jobs with timers do for one key in one batch. All times, the state's "milliseconds" too, are microseconds.

This module is sent to the executors with the tasks and so imports nothing else from the package.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

SPELLS = "source string, feed string, success boolean, time_min bigint, time_max bigint"
# The states of a silent feed, and after how many expected intervals each begins.
ESCALATIONS = (("warning", 2), ("critical", 4))


@dataclass
class FeedWaitState:
    """A feed's wait for its next success. Notices are (``changed_at``, ``state``, ``waiting_since``)."""

    interval: int
    since: int
    n_notices: int = 0

    def due(self, notice_no: int) -> int:
        return self.since + ESCALATIONS[notice_no][1] * self.interval

    def lasts_until(self, time: int) -> Iterator[tuple]:
        """The notices that fall due strictly before that time."""
        while self.n_notices < len(ESCALATIONS) and self.due(self.n_notices) < time:
            yield self.due(self.n_notices), ESCALATIONS[self.n_notices][0], self.since
            self.n_notices += 1

    def ends_with(self, success: int) -> Iterator[tuple]:
        """The notices up to a success, with which the next wait begins."""
        if success > (self.due(self.n_notices - 1) if self.n_notices else self.since):
            yield from self.lasts_until(success)
            if self.n_notices:
                yield success, "recovered", self.since
            self.since, self.n_notices = success, 0


def condense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last success, and failure, of each feed and ``slot``. A slot is too short to hold a silence."""
    for batch in batches:
        slots = pa.table(batch).group_by(
            ["source", "feed", "success", "slot"], use_threads=False
        )
        spells = slots.aggregate([("time", "min"), ("time", "max")])
        yield from spells.select(
            ["source", "feed", "success", "time_min", "time_max"]
        ).to_batches()


def escalate(
    intervals: Mapping[str, int],
    key: tuple[str, str],
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Take a feed through its new ``SPELLS`` and on to the clock, and set the timer for its next notice."""
    (source, feed), notices = key, []
    spells = None if state.hasTimedOut else pd.concat(frames)
    wait = FeedWaitState(
        intervals[source],
        *(state.get if state.exists else [int(spells["time_min"].min())]),
    )
    if spells is not None:
        for success in np.unique(
            spells.loc[spells["success"], ["time_min", "time_max"]]
        ).tolist():
            notices += wait.ends_with(success)
    notices += wait.lasts_until(state.getCurrentWatermarkMs())

    state.update((wait.since, wait.n_notices))
    if wait.n_notices < len(ESCALATIONS):
        state.setTimeoutTimestamp(max(wait.due(wait.n_notices), 1))
    if notices:
        columns = ["source", "feed", "changed_at", "state", "waiting_since"]
        yield pd.DataFrame(
            [(source, feed, *notice) for notice in notices], columns=columns
        )


def announce(
    mute: int, key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Pass on a shard's fetches that come over ``mute`` after their file's last one passed on, and the overdue ones.

    The state lists the files that are still muted, with the time of that fetch. The timer is for the first to expire.
    """
    columns = ["fetched_at", "file_id", "size_bytes", "file_name"]
    clock = state.getCurrentWatermarkMs()
    announced = dict(zip(*state.get)) if state.exists else {}
    chosen = []
    if not state.hasTimedOut:
        fetches = pd.concat(frame[columns] for frame in frames).sort_values(columns)
        for fetch, _copies in groupby(fetches.itertuples(index=False, name=None)):
            time, *_, name = fetch
            is_muted = name in announced and time <= announced[name] + mute
            if time < clock:
                chosen.append((*fetch, True))
            elif not is_muted:
                chosen.append((*fetch, False))
                announced[name] = int(time)

    if muted := {
        name: time for name, time in announced.items() if time + mute >= clock
    }:
        state.update((list(muted), list(muted.values())))
        state.setTimeoutTimestamp(max(min(muted.values()) + mute, 1))
    else:
        state.remove()
    if chosen:
        yield pd.DataFrame(chosen, columns=[*columns, "is_overdue"])
