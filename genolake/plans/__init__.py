"""Whole runs: refresh the catalog, report the collection's status, sync the collection."""

from genolake.plans.build import refresh_catalog
from genolake.plans.status import status_report
from genolake.plans.sync import SyncStopped, sync_collection

__all__ = ["SyncStopped", "refresh_catalog", "status_report", "sync_collection"]
