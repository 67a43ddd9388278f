"""The published warehouse: reference SQL, planted faults, stable keys, and refresh against a full load."""

import pytest

from rows import d
from sql_compare import assert_same
from wardstar.model import STAR_TABLES
from wardstar.operators import star as S
from wardstar.plans import refresh, star, star_sql
from wardstar.plans.warehouse import Warehouse
from wardstar.session import fresh_dir
from wardstar.sources import versions


@pytest.mark.parametrize("name", ["load_warehouse_full", "audit_star_constraints", "rekey_star_schema", "service_line_review",
                                  "index_fact_files"])
def test_job_matches_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/odd"
    assert_same(getattr(star, name)(spark, root), getattr(star_sql, name.upper() + "_SQL"), root)


def test_each_rule_finds_its_planted_fault(spark):
    facility, unit = STAR_TABLES["DimFacility"], STAR_TABLES["DimUnit"]
    facilities = spark.createDataFrame([("F1", "A", "T", "C", "AZ"), ("F2", "A", "T", "C", "ARIZ"), ("F3", "A", None, "C", "AZ"),
                                        ("F4", "A", "T", "C", "AZ"), ("F4", "B", "T", "C", "AZ")], facility.schema)
    units = spark.createDataFrame([("U1", "F1", "N", "ICU", 3), ("U2", "F2", "N", "ICU", 3), ("U3", "F9", "N" * 51, "ICU", 3),
                                   ("U4", "F4", "N", "ICU", 3), (None, "F1", "N", "ICU", 3)], unit.schema)
    found = {(r.rule, r.column_name): r.violations for r in S.audit(facilities, facility, {}).collect() if r.violations}
    assert found == {("length", "State"): 1, ("not_null", "FacilityType"): 1, ("primary_key", "FacilityID"): 2}
    found = {(r.rule, r.column_name): r.violations for r in S.audit(units, unit, {"DimFacility": facilities}).collect() if r.violations}
    assert found == {("length", "UnitName"): 1, ("not_null", "UnitID"): 1, ("foreign_key", "FacilityID"): 1}
    # both copies of F4 are rejected, and with them the unit of F4; so is the unit of the rejected F2
    published = S.accepted_rows(facilities, facility, S.rejected_rows(facilities, facility, {}))
    assert [r.FacilityID for r in published.collect()] == ["F1"]
    rejected = S.rejected_rows(units, unit, {"DimFacility": published})
    assert [r.UnitID for r in S.accepted_rows(units, unit, rejected).collect()] == ["U1"]
    dates = spark.createDataFrame([(1, d("2025-01-01")), (2, d("2025-01-01")), (3, d("2025-01-02"))], "DateKey int, Date date")
    whole = dates.selectExpr("*", "1 AS Year", "1 AS Month", "'x' AS MonthName", "1 AS Quarter", "'x' AS DayOfWeek", "true AS IsWeekend")
    calendar = STAR_TABLES["DimDate"]
    assert [r.DateKey for r in S.accepted_rows(whole, calendar, S.rejected_rows(whole, calendar, {})).collect()] == [3]


def content(spark, parts, name):
    columns = [c.name for c in STAR_TABLES[name].columns]
    return sorted(map(str, versions.read(spark, parts, name).select(*columns).collect()))


def test_refresh_equals_a_full_load_and_leaves_untouched_months(spark, data_dir):
    root, since, until = f"{data_dir}/sf0.001", "2025-07-01 00:00:00", "2025-06-30"
    full, stepwise = fresh_dir(spark, "full"), fresh_dir(spark, "stepwise")
    wh = Warehouse(spark, root, reuse_stays=True)
    expected = star.publish(wh, full)
    refresh.publish_before(spark, root, stepwise, since, until)
    _, before = versions.newest(spark, stepwise)
    counts = {r.table_name: r for r in refresh.Refresh(wh, stepwise, since, until).run().collect()}
    number, after = versions.newest(spark, stepwise)
    for name in STAR_TABLES:
        assert content(spark, after, name) == content(spark, expected, name), name
        r = counts[name]
        assert r.rows_before + r.rows_inserted - r.rows_deleted == r.rows_after == versions.rows_of(expected)[name]
    early = {p for p in before if p.table == "FactCensusDaily" and p.month < "2025-06"}
    assert early and early <= set(after)
    again = refresh.Refresh(wh, stepwise, since, "2025-12-31").run().collect()
    assert not any(r.rows_inserted or r.rows_updated or r.rows_deleted for r in again)
    assert versions.newest(spark, stepwise) == (number, after)


def test_members_keep_their_surrogate_keys(spark, data_dir):
    target = fresh_dir(spark, "keys")
    parts = star.publish(Warehouse(spark, f"{data_dir}/sf0.001"), target, ["DimProvider", "DimPayer"])
    fewer = [p for p in parts if p.table != "DimProvider"]
    fewer += versions.write_parts(versions.read(spark, parts, "DimProvider").filter("ProviderID > 'D0100'"), target, STAR_TABLES["DimProvider"])
    star.rekey(spark, fewer, f"{target}/first")
    first = {r.ProviderID: r.ProviderKey for r in spark.read.parquet(f"{target}/first/keys/DimProvider").collect()}
    star.rekey(spark, parts, f"{target}/second", f"{target}/first")
    second = {r.ProviderID: r.ProviderKey for r in spark.read.parquet(f"{target}/second/keys/DimProvider").collect()}
    assert first.items() <= second.items()
    assert sorted(second.values()) == list(range(1, len(second) + 1))
