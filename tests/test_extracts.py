"""Reading extracts: explicit schemas for Parquet, CSV and JSON; malformed values kept and flagged."""

import os
import tempfile

from wardstar.model import RAW_SCHEMAS
from wardstar.sources.extracts import flag_malformed_acuity, read_raw


def test_csv_and_json_keep_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="extracts-")
    header = ",".join(f.name for f in RAW_SCHEMAS["ed_visit"].fields)
    # made up for the test: the second line carries an unparseable arrival time
    lines = [header,
             "X1,P1,F01,U1,PY01,2025-01-01 08:00:00,,Admitted, 3,2025-01-02 00:00:00",
             "X2,P2,F01,U1,PY01,not-a-time,,Discharged,x,2025-01-02 00:00:00"]
    with open(os.path.join(folder, "ed_visit.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_raw(spark, folder, "ed_visit", "csv")
    rows = {r.ed_encounter_id: r for r in df.collect()}
    assert rows["X1"]._corrupt_record is None and rows["X1"].esi_acuity == " 3"
    assert rows["X2"]._corrupt_record is not None and rows["X2"].arrival_dt is None
    assert "_corrupt_record" not in RAW_SCHEMAS["ed_visit"].fieldNames()
    flagged = {r.ed_encounter_id: (r.esi_acuity, r.malformed) for r in flag_malformed_acuity(df).collect()}
    assert flagged == {"X1": (3, False), "X2": (None, True)}

    with open(os.path.join(folder, "code_list.json"), "w") as fh:
        fh.write('{"list_name": "drg", "code": "100", "label": "DRG 100", "weight": 1.25}\n{"list_name": \n')
    codes = read_raw(spark, folder, "code_list", "json").collect()
    assert len(codes) == 2 and sum(r._corrupt_record is not None for r in codes) == 1


def test_parquet_reads_with_the_declared_schema(spark, data_dir):
    df = read_raw(spark, f"{data_dir}/sf0.001", "unit_stay")
    assert df.schema == RAW_SCHEMAS["unit_stay"]


def test_csv_export_round_trips(spark):
    from wardstar.sources.writers import export

    df = spark.createDataFrame([("F01", "General", 3)], "facility_id string, facility_name string, stays int")
    path = export(df, tempfile.mkdtemp(prefix="export-") + "/mart", "csv")
    back = spark.read.schema(df.schema).option("header", "true").csv(path)
    assert back.collect() == df.collect()
