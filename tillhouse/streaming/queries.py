"""Queries that replay an extract through the streaming jobs.

The extract's rows or files arrive unchanged in several deliveries. After each one, the job resumes from
its checkpoint, processes the available data, and stops. The result is the final stored table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import TODAY, Extract
from tillhouse.models import staging
from tillhouse.plans.raw_load import RawLoader
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import ScratchFolder, new_scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import activity, load_watch, summaries

DELIVERIES = 3
