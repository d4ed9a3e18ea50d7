"""Physical plans: pruned scans, broadcast dimensions, top-k without a full sort, no Python."""

import contextlib
import io

from pedalflow.jobs import network, stations, trips


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_route_counts_read_only_needed_columns(spark, data_root):
    plan = _plan(network.top_routes(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string,start_date:date>" in plan
    assert "PushedFilters: [IsNotNull(end_station_id)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Sort " not in plan.replace("SortMergeJoin", "")


def test_station_lookups_broadcast_the_dimension(spark, data_root):
    plan = _plan(trips.keep_known_start(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "ReadSchema: struct<station_id:string>" in plan


def test_unseen_rides_deduplicates_before_the_join(spark, data_root):
    plan = _plan(trips.unseen_rides(spark, f"{data_root}/sf0.001"))
    anti = plan.index("LeftAnti")
    # A partial aggregate (de-duplication) sits below the anti-join in the tree.
    assert "HashAggregate" in plan[anti:]


def test_hot_paths_stay_in_the_jvm(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (
        trips.normalize_trips(spark, d),
        trips.check_ride_constraints(spark, d),
        network.daily_net_flow(spark, d),
        network.duration_percentiles_by_route(spark, d),
        stations.check_station_constraints(spark, d),
    ):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_monthly_usage_reads_the_rides_once(spark, data_root):
    assert _plan(network.monthly_usage(spark, f"{data_root}/sf0.001")).count(") Scan parquet") == 1


def test_network_report_does_not_read_the_rides_again(spark, data_root):
    assert "Scan parquet" not in _plan(network.network_report(spark, f"{data_root}/sf0.001"))
