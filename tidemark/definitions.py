"""Feature names, window definitions and the watermark delay."""

from __future__ import annotations

from dataclasses import dataclass

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The published feature names.
CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
CATEGORY_AFFINITY = "category_affinity_score"
ENGAGEMENT_RATE = "engagement_rate"
FEATURE_NAMES = (CLICK_RATE, AVG_DWELL_TIME, CATEGORY_AFFINITY, ENGAGEMENT_RATE)

# Default for a category or creator that is missing from the catalogue.
UNKNOWN = "Unknown"

# Minimum wall-clock interval between health records.
METRICS_INTERVAL_MS = 2000


@dataclass(frozen=True)
class Windowing:
    """Half-open, UTC-aligned event-time windows for one entity type, keyed by the ID column named in `entity`."""

    kind: str
    entity: str
    size_seconds: int
    slide_seconds: int

    def __post_init__(self) -> None:
        if (
            not 0 < self.slide_seconds <= self.size_seconds
            or self.size_seconds % self.slide_seconds
        ):
            raise ValueError("a window's size must be a positive multiple of its slide")

    @property
    def end_offsets(self) -> range:
        """Offsets in seconds from the start of an event's slide interval to the end of each window containing it."""
        return range(self.slide_seconds, self.size_seconds + 1, self.slide_seconds)


@dataclass(frozen=True)
class FeatureSpec:
    """Settings that batch and streaming runs must share to produce consistent feature values.

    A window closes on arrival of the first event whose event time is at least `delay_seconds` past the window end.
    """

    user: Windowing = Windowing("user", "user_id", HOUR, HOUR)
    content: Windowing = Windowing("content", "content_id", 15 * MINUTE, 5 * MINUTE)
    delay_seconds: int = 30

    def __post_init__(self) -> None:
        if self.delay_seconds < 0:
            raise ValueError("the watermark delay cannot be negative")

    @property
    def windowings(self) -> tuple[Windowing, Windowing]:
        return self.user, self.content


DEFAULT_SPEC = FeatureSpec()
