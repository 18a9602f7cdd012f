"""Test scans and join strategies in query plans, which results on small datasets cannot reveal."""

import re

import pytest

from docklens.catalog import get_package_queries
from docklens.ingest.feed import pages_to_messages
from docklens.ingest.validation import validate_messages, is_accepted
from docklens.marts import queries as marts
from docklens.operators.keyed import BROADCAST_ROWS, anti_join_existing
from docklens.schemas import SNAPSHOT_KEY
from docklens.sources.capture import Capture

QUERIES = get_package_queries("marts") | get_package_queries("audits")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        marts.network_overview,
        marts.hourly_network_curve,
        marts.fleet_mix_hourly,
        marts.problem_stations,
        marts.daily_network_trend,
        marts.weekday_hour_heatmap,
    ],
)
def test_mart_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    [pushed_filters], [read_schema] = re.findall("PushedFilters.*", plan), re.findall(
        "ReadSchema.*", plan
    )
    assert "GreaterThanOrEqual(collected_at" in pushed_filters
    assert not re.search("latitude|last_reported|snapshot_id", read_schema)


def test_json_is_parsed_once_regardless_of_filters(spark, awkward_dir, plan_of):
    capture = Capture(spark, awkward_dir)
    accepted_plan = plan_of(validate_messages(capture.messages()).where(is_accepted()))
    assert accepted_plan.count("from_json") == 1
    # One from_json parses the page and the other parses each of its records.
    assert plan_of(pages_to_messages(capture.pages())).count("from_json") == 2


def test_batch_is_broadcast_only_within_row_count_threshold(
    spark, awkward_dir, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    capture = Capture(session, awkward_dir)
    small_batch_plan, large_batch_plan = (
        plan_of(
            anti_join_existing(
                capture.readings(), capture.snapshots(), SNAPSHOT_KEY, row_count
            )
        )
        for row_count in [BROADCAST_ROWS, BROADCAST_ROWS + 1]
    )
    assert "hashpartitioning" not in small_batch_plan
    assert "BroadcastExchange" not in large_batch_plan
