"""Building small raw-extract DataFrames from a few hand-written rows (unset columns are null).

Every patient, stay, visit and booking the tests build is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wardstar.model import RAW_SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def raw(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def stay(eid, pid, admit, discharge=None, *, seq=1, fac="F01", typ="Inpatient", eligible=True, planned=False,
         **kw):
    row = dict(encounter_id=eid, patient_id=pid, facility_id=fac, provider_id="D1", payer_id="PY01",
               encounter_type=typ, admit_dt=ts(admit), discharge_dt=ts(discharge) if discharge else None,
               is_index_eligible=eligible, is_planned_readmit=planned, record_seq=seq,
               extracted_at=ts(discharge or admit))
    row.update(kw)
    return row
