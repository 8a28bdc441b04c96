"""Spark jobs for analyzing completion and abandonment of registered clinical trials."""

from trialstar.session import get_session
from trialstar.settings import DateRange, Settings, Support

__all__ = ["DateRange", "Settings", "Support", "get_session"]
