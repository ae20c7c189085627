"""Spark jobs that load, validate and analyse daily price bars."""

import sys

from pyspark import cloudpickle

from candlemill.operators.bars import company_bars, symbol_bars
from candlemill.operators.metrics import Windows, add_metrics
from candlemill.session import build_session
from candlemill.sinks.jdbc import JdbcTable
from candlemill.sinks.parquet import ParquetTable, Snapshot

__all__ = [
    "JdbcTable",
    "ParquetTable",
    "Snapshot",
    "Windows",
    "add_metrics",
    "build_session",
    "company_bars",
    "symbol_bars",
]

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
