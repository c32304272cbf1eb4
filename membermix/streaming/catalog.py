"""Registry of streaming jobs by name, and a runner that reads their inputs from a file source."""

from collections.abc import Callable
from typing import NamedTuple

from membermix.dates import DayRange
from membermix.sources.source import FileSource, Source
from membermix.streaming.area_windows import AreaWindows
from membermix.streaming.cancellations import QuickCancellations
from membermix.streaming.daily import BandDropAlerts, ClosedDays, StreamingSync
from membermix.streaming.job import StreamingJob, read_stream
from membermix.streaming.revised import CorrectedStoreDays, FeedStoreDays
from membermix.streaming.visits import MemberVisits


class StreamSpec(NamedTuple):
    """A job class, its streaming input tables, and a factory for its other `start` arguments."""

    job: type[StreamingJob]
    streamed: tuple[str, ...] = ("pos_orders",)
    static: Callable[[Source], list] = lambda source: []


STREAMS = {
    "sync": StreamSpec(
        StreamingSync, static=lambda s: [s, DayRange.since(s.rules.first_day)]
    ),
    "closed-days": StreamSpec(ClosedDays),
    "band-drop-alerts": StreamSpec(BandDropAlerts),
    "area-windows": StreamSpec(AreaWindows, static=lambda s: [s.table("shops_area")]),
    "member-visits": StreamSpec(MemberVisits),
    "feed-days": StreamSpec(FeedStoreDays, ("order_feed",)),
    "corrected-days": StreamSpec(
        CorrectedStoreDays, ("order_changes",), lambda s: [s.orders()]
    ),
    "cancellations": StreamSpec(QuickCancellations, ("pos_orders", "order_changes")),
}


def run_stream(
    name: str,
    source: FileSource,
    folder: str,
    trigger_interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the named job in `folder` until it stops. Its streaming inputs must be directories.

    `max_files_per_trigger` caps the files read per table in each micro-batch of a backlog.
    """
    spec = STREAMS[name]
    options = (
        {"maxFilesPerTrigger": str(max_files_per_trigger)}
        if max_files_per_trigger
        else {}
    )
    streams = [
        read_stream(source.spark, t, source.path(t), **options) for t in spec.streamed
    ]
    spec.job(source.spark, folder, source.rules, trigger_interval).run(
        *streams, *spec.static(source)
    )
