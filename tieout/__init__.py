"""Reconcile daily source extracts against their target table using Spark."""

from tieout.operators.answers import answer_requests, day_payload
from tieout.operators.breaks import compare_tables
from tieout.operators.folder import reconcile_day, reconcile_folder, reconcile_tokens
from tieout.operators.items import Reconciliation
from tieout.operators.reports import day_reports
from tieout.operators.totals import control_totals
from tieout.session import build_session
from tieout.spec import Field, ReconSpec, SpecError

__all__ = [
    "Field",
    "ReconSpec",
    "Reconciliation",
    "SpecError",
    "answer_requests",
    "build_session",
    "compare_tables",
    "control_totals",
    "day_payload",
    "day_reports",
    "reconcile_day",
    "reconcile_folder",
    "reconcile_tokens",
]
