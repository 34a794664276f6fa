"""Parameters shared by the jobs: default ranges, the detection grid and rule settings."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def ms(text: str) -> int:
    """Epoch milliseconds of an ISO-8601 UTC time such as ``2025-03-01T00:00:00Z``."""
    value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int(value.timestamp() * 1000)


#: Default analytics range: the two months the logs cover.
DEFAULT_FROM_MS = ms("2025-03-01T00:00:00Z")
DEFAULT_TO_MS = ms("2025-05-01T00:00:00Z")
#: Default "now" for jobs that need one (exports, triage, retention).
DEFAULT_AS_OF_MS = ms("2025-05-01T00:00:00Z")


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ..., <= end`` in epoch ms.

    Detection runs on a fixed schedule; each grid point is one ``as_of``.
    A single time is ``Grid(t, t, step)``.
    """

    start: int
    end: int
    step: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.step <= 0 or self.end < self.start:
            raise ValueError("grid needs step > 0 and end >= start")

    @property
    def last(self) -> int:
        return self.start + (self.end - self.start) // self.step * self.step

    @property
    def size(self) -> int:
        return (self.end - self.start) // self.step + 1

    @staticmethod
    def at(as_of: int, step: int = 5 * MINUTE_MS) -> "Grid":
        return Grid(as_of, as_of, step)


#: The detection schedule: every five minutes over the logs' two months.
DEFAULT_GRID = Grid(ms("2025-03-01T00:05:00Z"), ms("2025-05-01T00:00:00Z"), 5 * MINUTE_MS)


@dataclass(frozen=True)
class RuleConfig:
    """Windows and thresholds of the detection rules (defaults are the service's)."""

    spraying_window_ms: int = 5 * MINUTE_MS
    spraying_min_users: int = 10
    stuffing_window_ms: int = 5 * MINUTE_MS
    stuffing_min_ips: int = 10
    concurrent_window_ms: int = 15 * MINUTE_MS
    concurrent_min_ips: int = 3
    mass_delete_window_ms: int = 60_000
    mass_delete_min: int = 10
    volume_baseline_ms: int = 30 * DAY_MS
    volume_current_ms: int = HOUR_MS
    volume_min_current: int = 50
    volume_multiplier: float = 10.0
    enumeration_window_ms: int = 10 * MINUTE_MS
    enumeration_min_topics: int = 5
    dormant_baseline_ms: int = 30 * DAY_MS
    dormant_current_ms: int = HOUR_MS
    dormant_inactive_ms: int = 30 * DAY_MS
    dormant_multiplier: float = 5.0
    off_hours_window_ms: int = DAY_MS
    off_hours_min: int = 20
    off_hours_start: int = 9
    off_hours_end: int = 19
    off_hours_zone: str = "Europe/Moscow"
    escalation_window_ms: int = HOUR_MS
    #: Suppression window per incident type, in ms.
    suppression_ms: dict = field(
        default_factory=lambda: {
            "brute_force": 5 * MINUTE_MS,
            "concurrent_sessions": 15 * MINUTE_MS,
            "mass_delete": 60_000,
            "volume_anomaly": HOUR_MS,
            "topic_enumeration": 10 * MINUTE_MS,
            "inactive_account_activation": HOUR_MS,
            "off_hours_activity": DAY_MS,
            "privilege_escalation": 0,
        }
    )


DEFAULT_RULES = RuleConfig()
