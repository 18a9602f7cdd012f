"""Warehouse jobs, each run against a fresh warehouse loaded from a capture."""

from collections.abc import Sequence
from dataclasses import astuple, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import MINUTE
from docklens.ingest.load import load_reading_batch
from docklens.marts.latest import build_latest_from_history
from docklens.marts.statistics import daily_corrections, daily_stats
from docklens.operators.frames import (
    cast_decimals_to_double,
    create_literal_df,
    union_by_name,
)
from docklens.plans.report import write_report, build_station_scorecard
from docklens.schemas import SNAPSHOT_FIELDS
from docklens.session import run_concurrently
from docklens.sources.capture import CAPTURED_AT, Capture
from docklens.sources.scratch import materialize
from docklens.sources.topics import FolderTopic
from docklens.sources.warehouse import Warehouse
from docklens.streaming.publisher import publish_pending_pages
