"""Admission policy: the limits that are not per tenant."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_MAX_BYTES = 4 * 1024 * 1024  # largest accepted request, 4 MiB
DEFAULT_CAPACITY = 8192  # overload budget in requests
DEFAULT_TOPIC = "telemetry.otlp"

OVERLOAD_POLICIES = ("reject_new", "drop_oldest")


@dataclass(frozen=True)
class Policy:
    """Gateway-wide limits.

    ``max_bytes`` <= 0 means the 4 MiB default.  ``global_rate`` <= 0 turns the
    shared per-replica bucket off; otherwise ``global_burst`` must be > 0.
    Overload shedding keeps ``capacity`` requests per replica and tumbling
    ``window_s`` window, by ``overload`` policy.
    """

    max_bytes: int = DEFAULT_MAX_BYTES
    global_rate: float = 0.0
    global_burst: int = 0
    capacity: int = DEFAULT_CAPACITY
    window_s: float = 1.0
    overload: str = "reject_new"
    topic: str = DEFAULT_TOPIC

    def __post_init__(self):
        if self.overload not in OVERLOAD_POLICIES:
            raise ValueError(f"overload policy must be one of {OVERLOAD_POLICIES}")
        if self.global_rate > 0 and self.global_burst <= 0:
            raise ValueError("global_burst must be > 0 when global_rate is > 0")
        if self.capacity <= 0:
            raise ValueError("capacity must be > 0")
        if self.window_s <= 0:
            raise ValueError("window_s must be > 0")

    @property
    def size_limit(self) -> int:
        return self.max_bytes if self.max_bytes > 0 else DEFAULT_MAX_BYTES

    @property
    def global_enabled(self) -> bool:
        return self.global_rate > 0

    @property
    def window_us(self) -> int:
        return int(round(self.window_s * 1_000_000))


# The landing-table jobs' operating profile: 64 KiB requests, a shared
# 40 events/s bucket with burst 600 per replica, and at most 3 requests per
# replica per second before overload shedding.
LANDING_POLICY = Policy(
    max_bytes=65536,
    global_rate=40.0,
    global_burst=600,
    capacity=3,
    window_s=1.0,
    overload="reject_new",
)
