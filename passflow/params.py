"""Model parameters of route search, assignment and crowding."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FlowParams:
    """Parameters of the passenger-flow model.

    transfer_seconds advances the clock on an interchange transfer, while
    transfer_penalty is the cost the route search charges for one; the two
    are separate settings with the same default.
    """

    # Seconds a transfer adds to the clock.
    transfer_seconds: int = 900
    # Search cost of a transfer edge.
    transfer_penalty: int = 900
    # Cost per intermediate stop, added after the search.
    dwell_seconds: int = 45
    # Routes kept per origin-destination pair.
    k: int = 4
    # Logit dispersion of the relative-cost route choice.
    theta: float = 3.0
    # Crowding weights: standing (above seats) and overload (above capacity).
    alpha: float = 1.7
    beta: float = 4.0
    # Window lengths in minutes; each divides a day.
    granularities: tuple[int, ...] = (15, 30, 60)
    # Size guard for tables that are broadcast or shipped to search tasks.
    # Network tables (stations, sections, edges, trains) are bounded by the
    # size of the network, never by the number of taps.
    max_network_rows: int = 2_000_000

    def __post_init__(self) -> None:
        for g in self.granularities:
            if g <= 0 or 1440 % g:
                raise ValueError(f"granularity {g} does not divide a day")
        if self.k < 1:
            raise ValueError("k must be at least 1")


DEFAULT = FlowParams()
