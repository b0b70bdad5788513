"""Asset identities: components of small graphs worked out by hand, and hot keys in the plan."""

from __future__ import annotations

from compare import data_dir, duckdb_rows, rows_of

from fleetrecon.plans import identity

COLUMNS = ["customerId", "neInstanceId", "component_id", "elements", "serials"]
EDGE = "customerId bigint, seq bigint, neInstanceId bigint, serialNumber string"


def components(spark, hardware, coverage):
    return identity.identity_components_of(spark.createDataFrame(hardware, EDGE),
                                           spark.createDataFrame(coverage, EDGE))


def test_links_through_both_feeds_join_within_one_tenant(spark):
    hardware = [(1, 1, 30, "a"), (1, 2, 20, "b"), (1, 3, 40, "c"), (1, 4, None, "a"), (2, 1, 10, "a")]
    coverage = [(1, 1, 30, "b"), (1, 2, 40, None), (1, 3, 30, "b")]
    got = {tuple(r) for r in components(spark, hardware, coverage).collect()}
    assert got == {(1, 20, 20, 2, 2), (1, 30, 20, 2, 2), (1, 40, 40, 1, 1), (2, 10, 10, 1, 1)}


def test_long_chain_and_shared_serial(spark):
    chain = [(1, 2 * i + k, 100 - i - k, f"s{i}") for i in range(40) for k in (0, 1)]
    star = [(2, i, i + 5, "shared") for i in range(300)]
    got = {tuple(r) for r in components(spark, chain + star, []).collect()}
    assert got == ({(1, 100 - i, 60, 41, 40) for i in range(41)} | {(2, i + 5, 5, 300, 1) for i in range(300)})


def test_empty_feeds_have_no_identities(spark):
    assert components(spark, [], []).collect() == []


def test_large_components_can_be_split_over_tasks(spark):
    """Both inputs of the last join are tables, so its hot partitions can be split."""
    plan = components(spark, [(1, 1, 1, "a")], [])._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan


def test_matches_recursive_sql(spark):
    for folder in ("sf0.001", "odd"):
        base = data_dir(folder)
        got = rows_of(identity.asset_identity_components(spark, base))
        assert got == duckdb_rows(identity.ASSET_IDENTITY_COMPONENTS_SQL, base, COLUMNS)
