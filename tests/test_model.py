"""The declared tables: 22 star tables, parents before children, and 12 raw extracts with explicit types."""

from wardstar.model import RAW_SCHEMAS, STAR_TABLES


def test_star_schema_declares_all_constraints():
    tables = STAR_TABLES.values()
    columns = [c for t in tables for c in t.columns]
    assert sum(t.name.startswith("Dim") for t in tables) == 12 and len(tables) == 22
    assert len(columns) == 135
    assert sum(not c.nullable for c in columns) == 117
    assert sum(c.length is not None for c in columns) == 75
    assert sum(len(t.parents) for t in tables) == 36
    assert sum(len(t.indexes) for t in tables) == 25


def test_keys_parents_and_dates_name_columns_and_parents_come_first():
    seen = []
    for table in STAR_TABLES.values():
        names = {c.name for c in table.columns}
        assert {*table.key, *table.parents, *table.unique, *table.indexes} <= names
        assert set(table.parents.values()) <= set(seen)
        assert (table.leading_date in names) == table.name.startswith("Fact")
        seen.append(table.name)


def test_raw_extracts_have_explicit_types():
    assert len(RAW_SCHEMAS) == 12
    for schema in RAW_SCHEMAS.values():
        assert all(f.dataType.simpleString() != "void" for f in schema.fields)
    assert RAW_SCHEMAS["unit_stay"]["devices"].dataType.elementType.fieldNames() == ["device_type", "start_dt",
                                                                                      "end_dt"]
