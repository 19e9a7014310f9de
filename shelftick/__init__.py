"""Marketplace listing and stock market analytics on Spark."""

from shelftick.config import DayRange, Settings
from shelftick.session import build_session
from shelftick.sources.feeds import Feeds
from shelftick.storage.warehouse import Warehouse

__all__ = ["DayRange", "Feeds", "Settings", "Warehouse", "build_session"]
