"""Weekly engagement features from prints, taps and payments, with data quality checks on the raw files.

This module re-exports the main pipeline's steps; the other jobs are in the subpackages.
"""

from weekfeat.features.table import aligned_feature_table, feature_table
from weekfeat.operators.activity import as_activity
from weekfeat.operators.flatten import flatten
from weekfeat.operators.weeks import last_week, recent_weeks, trailing_weeks
from weekfeat.plans.load import load_deliveries
from weekfeat.plans.runs import build_and_export, run_from_files
from weekfeat.quality.raw import raw_reports
from weekfeat.quality.reports import DataQualityError
from weekfeat.session import session_builder
from weekfeat.sources.files import read_deliveries, read_files
from weekfeat.specs import PAYS, PRINTS, TAPS, DatasetSpec, Field

__version__ = "0.1.0"

__all__ = [
    "PAYS",
    "PRINTS",
    "TAPS",
    "DataQualityError",
    "DatasetSpec",
    "Field",
    "aligned_feature_table",
    "as_activity",
    "build_and_export",
    "feature_table",
    "flatten",
    "last_week",
    "load_deliveries",
    "raw_reports",
    "read_deliveries",
    "read_files",
    "recent_weeks",
    "run_from_files",
    "session_builder",
    "trailing_weeks",
]
