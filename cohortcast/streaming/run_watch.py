"""Stateful processing for one bucket of runs in the status feed: classify new events, emit alerts and evict state.

Times are in microseconds. An event's arrival time is the latest time reached by its run, or by the feed before this
batch. No on-time event can then precede the run's *cutoff*, its last arrival time minus the allowed lateness. An event
therefore stays in state only until the cutoff passes it, or while it awaits a successor that could still be on time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# One entry per tracked run. The run is re-evaluated once the watermark passes ``due`` (in milliseconds).
STATE_SCHEMA = """entries array<struct<
    key: struct<run_id: string>,
    value: struct<
        due: bigint,
        events: array<struct<at: bigint, event_id: bigint, run_status: string, arrival: bigint, is_waiting: boolean>>
    >
>>"""

# Alert rows, plus one progress row (null ``alert_kind``) with the max event time and the change in tracked run count.
FINDINGS_SCHEMA = "run_id string, at bigint, event_id bigint, run_status string, alert_kind string, state_change int"

# ``run`` indexes the runs processed in a single call and is not persisted.
_EVENT_DTYPE = [
    ("at", "i8"),
    ("event_id", "i8"),
    ("run_status", "O"),
    ("arrival", "i8"),
    ("is_waiting", "?"),
    ("run", "i8"),
]
_LONG_AGO, _NEVER = -(2**62), 2**62


@dataclass(frozen=True)
class RunMonitor:
    silence: int
    lateness: int
    final_statuses: frozenset[str]

    def follow(
        self, _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process the runs that have new events or an expired timeout. Passed to ``applyInPandasWithState``."""
        watermark_ms = state.getCurrentWatermarkMs()
        watermark_us = 1000 * watermark_ms or _LONG_AGO
        run_states = (
            {key[0]: value for key, value in state.get[0]} if state.exists else {}
        )
        n_runs_before = len(run_states)
        run_indices = {
            run_id: i
            for i, run_id in enumerate(
                run_id
                for run_id, (timeout_ms, _) in run_states.items()
                if timeout_ms < watermark_ms
            )
        }
        incoming = [_to_event_array(frame, run_indices) for frame in frames]
        run_ids = list(run_indices)
        buffered_by_run = (
            (i, run_states.pop(run_id)[1])
            for i, run_id in enumerate(run_ids)
            if run_id in run_states
        )
        buffered = np.array(
            [(*event, i) for i, run_events in buffered_by_run for event in run_events],
            _EVENT_DTYPE,
        )
        new_events = _get_new_events(
            incoming,
            buffered,
            reached=_get_latest_arrivals(
                buffered, len(run_ids), watermark_us + self.lateness
            ),
        )
        events = np.concatenate([buffered, new_events])
        silent, retained = self._settle(
            events,
            _get_latest_arrivals(events, len(run_ids), watermark_us + self.lateness),
        )

        run_states |= self._entries(retained, run_ids)
        if run_states:
            state.update(
                ([((run_id,), value) for run_id, value in run_states.items()],)
            )
            state.setTimeoutTimestamp(
                min(timeout_ms for timeout_ms, _ in run_states.values())
            )
        else:
            state.remove()
        if len(events):
            alerts = {"late": new_events[self._is_late(new_events)], "silent": silent}
            rows = [
                (run_ids[event[-1]], *event[:3], kind, 0)
                for kind, alert_events in alerts.items()
                for event in alert_events.tolist()
            ]
            progress = (
                None,
                int(events["at"].max()),
                0,
                None,
                None,
                len(run_states) - n_runs_before,
            )
            yield pd.DataFrame(
                [*rows, progress],
                columns=[field.split()[0] for field in FINDINGS_SCHEMA.split(",")],
            )

    def _is_late(self, events: np.ndarray) -> np.ndarray:
        return events["at"] < events["arrival"] - self.lateness

    def _settle(
        self, events: np.ndarray, reached: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the events followed by a confirmed silence, and the events to retain in state."""
        run_cutoffs = reached - self.lateness
        is_late = self._is_late(events)
        on_time, late = events[~is_late], events[is_late]
        on_time = on_time[
            np.lexsort((on_time["event_id"], on_time["at"], on_time["run"]))
        ]
        cutoff = run_cutoffs[on_time["run"]]
        is_active = np.array(
            [status not in self.final_statuses for status in on_time["run_status"]],
            bool,
        )
        next_event_at = np.where(
            np.diff(on_time["run"], append=-1) == 0, np.roll(on_time["at"], -1), _NEVER
        )
        on_time["is_waiting"] = is_active & (
            next_event_at - on_time["at"] > self.silence
        )
        is_silent = on_time["is_waiting"] & (on_time["at"] + self.silence < cutoff)
        should_retain = ~is_silent & (on_time["is_waiting"] | (on_time["at"] >= cutoff))
        # Late events are retained only for deduplication.
        return on_time[is_silent], np.concatenate(
            [on_time[should_retain], late[late["arrival"] >= run_cutoffs[late["run"]]]]
        )

    def _entries(
        self, kept: np.ndarray, run_ids: list[str]
    ) -> dict[str, tuple[int, list[tuple]]]:
        """Build a ``(timeout_ms, events)`` state entry for each run with retained events."""
        waiting = kept[kept["is_waiting"]]
        deadlines = np.full(len(run_ids), _NEVER)
        np.minimum.at(deadlines, waiting["run"], waiting["at"] + self.silence)
        timeouts_ms = np.maximum(
            np.where(
                deadlines < _NEVER,
                deadlines,
                _get_latest_arrivals(kept, len(run_ids), _LONG_AGO),
            )
            // 1000,
            1,
        ).tolist()
        entries = {}
        for event in kept.tolist():
            entries.setdefault(run_ids[event[-1]], (timeouts_ms[event[-1]], []))[
                1
            ].append(event[:-1])
        return entries


def _to_event_array(frame: pd.DataFrame, numbers: dict[str, int]) -> np.ndarray:
    """Convert the frame to a structured array. Unseen runs are added to ``numbers``, the run id to index mapping."""
    events = np.zeros(len(frame), _EVENT_DTYPE)
    events["run"] = [
        numbers.setdefault(run_id, len(numbers)) for run_id in frame["run_id"].tolist()
    ]
    for name in ("at", "event_id", "run_status"):
        events[name] = frame[name].to_numpy()
    return events


def _get_latest_arrivals(
    events: np.ndarray, n_runs: int, lower_bound: int
) -> np.ndarray:
    arrivals = np.full(n_runs, lower_bound)
    np.maximum.at(arrivals, events["run"], events["arrival"])
    return arrivals


def _get_new_events(
    incoming: list[np.ndarray], held: np.ndarray, reached: np.ndarray
) -> np.ndarray:
    """Return the deduplicated events not already in ``held``, sorted by run and event id, with arrival times set."""
    events = np.concatenate([held, *incoming])
    order = np.lexsort((events["event_id"], events["run"]))
    unique_indices = order[
        (
            np.diff(events["run"][order], prepend=-1)
            | np.diff(events["event_id"][order], prepend=0)
        )
        != 0
    ]
    new_events = events[unique_indices[unique_indices >= len(held)]]
    new_events["arrival"] = (
        pd.Series(np.maximum(new_events["at"], reached[new_events["run"]]))
        .groupby(new_events["run"])
        .cummax()
    )
    return new_events
