"""One-off runs of each streaming job that process a source directory and return the result table.

Each run writes its output to a new path under the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from trialstar.session import make_scratch_path
from trialstar.sources.tables import read_table, stream_table
from trialstar.streaming.alerts import AbandonmentAlerts
from trialstar.streaming.daily_outcomes import DailyOutcomes
from trialstar.streaming.quality_gate import QualityGate
from trialstar.streaming.running_totals import ConditionOutcomes, StatusCounts
