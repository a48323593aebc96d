"""Test streaming jobs against the batch models with out-of-order deliveries, crashes and restarts."""

import os
import random
import time
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.checking import rows_of
from tests.made_up import event, write_landing_file, gzip_records, build_raw_rows
from tillhouse.models.staging import RAW_SCHEMA
from tillhouse.plans.raw_load import RawLoader
from tillhouse.sources.tables import Table
from tillhouse.streaming import activity

NOON = datetime(2026, 2, 10, 12)
DAY = timedelta(days=1)


def test_raw_stream_includes_adopted_and_loaded_rows(
    spark, warehouse, landing, tmp_path
):
    pq.write_table(
        made_up.create_arrow_table(
            build_raw_rows([event("old", NOON)], NOON), RAW_SCHEMA
        ),
        tmp_path / "raw.parquet",
    )
    loader = RawLoader(warehouse)
    loader.adopt(str(tmp_path / "raw.parquet"))
    activity.count_activity(loader.stream(), warehouse)
    write_landing_file(
        landing, "a.json.gz", gzip_records(event("new", NOON), event("old", NOON))
    )
    loader.load(landing, NOON + DAY)
    activity.count_activity(loader.stream(), warehouse)
    assert rows_of(activity.read_activity(warehouse), "hour_start", "events") == [
        (NOON, 2)
    ]
