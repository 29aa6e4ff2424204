"""Tests comparing approximate and iterative query results with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.compare import assert_same_rows, connect
from tests.samples import make_table_df, make_trip
from tests.test_operators import exact_page_rank
from tripflow.definitions import load_sql_definition
from tripflow.reports import bases, queries
from tripflow.schemas import FHV

ALL_TRIPS = f"({load_sql_definition('all_trips')})"


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, datasets):
    return (
        str(datasets / request.param)
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_base_counts_are_within_five_percent(spark, data_dir):
    exact = connect(data_dir).execute(
        "SELECT if(grouping(pulocationid), 'total', 'location'), pulocationid, count(*), "
        "count(DISTINCT affiliated_base_number) FROM fhv_tripdata WHERE affiliated_base_number <> '' "
        "GROUP BY ROLLUP (pulocationid)"
    )
    exact = {row[:3]: row[3] for row in exact.fetchall()}
    estimated = {
        row[:3]: row[3]
        for row in queries.approx_bases_per_location(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_merges_separately_stored_monthly_sketches(spark, warehouse):
    for month, base_numbers in [(1, "ABC"), (2, "XY"), (2, "BCD")]:
        rows = [
            make_trip(FHV, affiliated_base_number=base, file_month=date(2019, month, 1))
            for base in base_numbers
        ]
        sketches_df = bases.store_base_sketches(
            warehouse, "sketches", make_table_df(spark, FHV, rows)
        )
    assert_same_rows(
        bases.estimate_distinct_bases(sketches_df),
        [("location", 1, 6, 4), ("total", None, 6, 4)],
    )


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = connect(data_dir).execute(
        f"SELECT service, hour(pickup_datetime), list_sort(list(seconds)) FROM {ALL_TRIPS} "
        "WHERE seconds > 0 GROUP BY ALL"
    )
    groups = {row[:2]: row[2] for row in groups.fetchall()}
    rows = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for service, hour, count, *estimates in rows:
        durations = groups[service, hour]
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_zone_flow_rank_matches_exact_page_rank(spark, data_dir):
    connection = connect(data_dir)
    nodes = [
        node
        for (node,) in connection.execute(
            "SELECT locationid FROM zone_lookup"
        ).fetchall()
    ]
    routes = connection.execute(
        f"SELECT pulocationid, dolocationid, count(*) FROM {ALL_TRIPS} GROUP BY ALL"
    ).fetchall()
    edges = [route for route in routes if route[0] in nodes and route[1] in nodes]
    expected = [
        (node, sum(weight for src, _, weight in edges if src == node), score)
        for node, score in exact_page_rank(nodes, edges)
    ]
    assert_same_rows(queries.zone_flow_rank(spark, data_dir), expected)
