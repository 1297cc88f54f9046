"""Structured Streaming jobs that process the source tables incrementally."""

from rosterbridge.streaming.base import Pace, StreamJob
from rosterbridge.streaming.enrollments import ProvisioningLag, TrackingMerge
from rosterbridge.streaming.landed import DateSheets, ImportMonitor
from rosterbridge.streaming.registrations import (
    EnrollmentFeed,
    NewUsers,
    RegistrationActivity,
    UntrackedRegistrations,
)

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        EnrollmentFeed,
        NewUsers,
        RegistrationActivity,
        UntrackedRegistrations,
        TrackingMerge,
        ProvisioningLag,
        ImportMonitor,
        DateSheets,
    )
}

__all__ = ["STREAMS", "Pace", "StreamJob"]
