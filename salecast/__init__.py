"""Forecast which companies sell on a given day, from commodity trades and market quotes, on Spark."""

from salecast.learning.settings import BoostSettings
from salecast.operators.activity import multilabel_targets
from salecast.operators.features import FeatureTable, build_features, lagged_features
from salecast.operators.market import History, merged_rows
from salecast.plans.forecast import Forecaster, predict
from salecast.plans.ingest import workbook_history
from salecast.plans.training import TrainingRun, cross_validate, train
from salecast.session import get_session
from salecast.sources.models import SavedModels
from salecast.sources.store import Store
from salecast.sources.workbooks import read_workbook_files

__all__ = [
    "BoostSettings",
    "FeatureTable",
    "Forecaster",
    "History",
    "SavedModels",
    "Store",
    "TrainingRun",
    "build_features",
    "cross_validate",
    "get_session",
    "lagged_features",
    "merged_rows",
    "multilabel_targets",
    "predict",
    "read_workbook_files",
    "train",
    "workbook_history",
]
