"""Warehouse reports: the eight indicators and the station scorecard for analysts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from docklens.functions.clock import as_utc, utc_midnight, now
from docklens.marts import indicators
from docklens.marts.ranking import stored_newest_run
from docklens.operators.frames import cast_decimals_to_double
from docklens.session import run_concurrently
from docklens.sources.files import Folder
from docklens.sources.tables import OverwriteTable
from docklens.sources.warehouse import Warehouse

STATION_SCORECARD_SQL = """
WITH week AS (
    SELECT station_code,
           count(DISTINCT day_bucket) AS days,
           sum(snapshot_count) AS snapshots,
           sum(empty_count) AS empty,
           sum(saturated_count) AS saturated
    FROM mart_daily_station_stats
    WHERE collected_date >= :first_day
    GROUP BY station_code
), run AS (
    SELECT station_code, rank_saturation, rank_availability
    FROM mart_station_ranking
    WHERE computed_date = :run_day AND computed_at = :run_at
)
SELECT station_code, station_name, station_status, bikes_available,
       collected_at AS last_seen_at,
       coalesce(week.days, 0) AS week_days,
       coalesce(week.snapshots, 0) AS week_snapshots,
       coalesce(week.empty, 0) AS week_empty,
       coalesce(week.saturated, 0) AS week_saturated,
       rank_saturation, rank_availability
FROM mart_station_latest
LEFT JOIN week USING (station_code)
LEFT JOIN run USING (station_code)
"""


def build_station_scorecard(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Join each station's latest state with its past week's totals and ranks at run ``as_of``."""
    as_of = as_utc(as_of)
    first_day = (as_of - indicators.TREND_WINDOW).date()
    return warehouse.sql(
        STATION_SCORECARD_SQL, first_day=first_day, run_day=as_of.date(), run_at=as_of
    )


def build_indicators(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Return the eight indicators by name. Each reads only the date partitions in its window."""
    as_of = as_utc(as_of)
    history = warehouse.history
    hourly = warehouse.hourly
    daily = warehouse.daily
    latest_ranking_df = stored_newest_run(warehouse)
    return {
        "network_overview": indicators.network_overview(warehouse.latest.read(), as_of),
        "top_saturated_stations": indicators.top_saturated(latest_ranking_df),
        "top_empty_stations": indicators.top_empty(latest_ranking_df),
        "hourly_network_curve": indicators.hourly_curve(
            hourly.read_since(as_of - indicators.CURVE_WINDOW), as_of
        ),
        "fleet_mix_hourly": indicators.fleet_mix(
            history.read_since(as_of - indicators.FLEET_WINDOW), as_of
        ),
        "problem_stations": indicators.problem_stations(
            history.read_since(as_of - indicators.PROBLEM_WINDOW), as_of
        ),
        "daily_network_trend": indicators.daily_trend(
            daily.read_since(utc_midnight(as_of) - indicators.TREND_WINDOW), as_of
        ),
        "weekday_hour_heatmap": indicators.weekday_heatmap(
            hourly.read_since(as_of - indicators.HEATMAP_WINDOW), as_of
        ),
    }


def write_report(
    warehouse: Warehouse, as_of: datetime | None = None, output_path: str | None = None
) -> dict[str, OverwriteTable]:
    """Write each indicator to its own folder under ``output_path``, by default in the warehouse."""
    spark = warehouse.spark
    folder = Folder(spark, output_path) if output_path else warehouse.folder / "reports"
    results = {
        name: cast_decimals_to_double(df)
        for name, df in build_indicators(warehouse, as_of or now()).items()
    }
    tables = {
        name: OverwriteTable(folder / name, df.schema) for name, df in results.items()
    }
    run_concurrently(
        spark, *[partial(tables[name].replace, df) for name, df in results.items()]
    )
    return tables
