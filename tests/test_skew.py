"""A made-up patient holding a third of all records must not change the answers."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd

from wardlens.plans import features as fe
from wardlens.sources.schemas import RAW_SCHEMAS


def _df(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_hot_patient_features_match_brute_force(spark):
    rng = random.Random(11)
    day0 = dt.date(2020, 1, 1)
    patients = [f"p{i}" for i in range(20)]
    enc, cond, meds, obs = [], [], [], []
    for i, p in enumerate(patients):
        for k in range(3):
            s = day0 + dt.timedelta(days=rng.randint(0, 700))
            enc.append({"id": f"{p}-e{k}", "start_date": s, "stop_date": s + dt.timedelta(days=rng.randint(0, 6)),
                        "patient_id": p, "encounter_class": "inpatient", "total_claim_cost": Decimal("10.00")})
    hot = "p0"
    # The hot patient owns about a third of the event rows, many on the same days.
    for p, n in [(hot, 3000)] + [(p, 300) for p in patients[1:]]:
        for _ in range(n // 10):
            s = day0 + dt.timedelta(days=rng.randint(-100, 720))
            e = None if rng.random() < 0.3 else s + dt.timedelta(days=rng.randint(-2, 60))
            cond.append({"start_date": s, "stop_date": e, "patient_id": p, "code": rng.choice(["44054006", "1"]),
                         "description": rng.choice(["x (disorder)", "y (finding)"])})
            meds.append({"start_date": s, "stop_date": e, "patient_id": p, "code": "m"})
            obs.append({"date": s, "patient_id": p, "code": "4548-4", "value": f"{rng.randint(40, 120) / 10}",
                        "type": "numeric"})
    people = _df(spark, "patients", [{"id": p, "birthdate": dt.date(1960, 1, 1), "gender": "F"} for p in patients])
    cohort = fe.build_cohort(people, _df(spark, "encounters", enc))
    got_c = {r.stay_id: r for r in fe.build_conditions(cohort, _df(spark, "conditions", cond),
                                                        _df(spark, "observations", obs)).collect()}
    got_m = {r.stay_id: r.active_medications for r in fe.build_medications(cohort, _df(spark, "medications",
                                                                                       meds)).collect()}
    C, M, O = pd.DataFrame(cond), pd.DataFrame(meds), pd.DataFrame(obs)
    for st in cohort.collect():
        z = st.stay_end
        c = C[C.patient_id == st.patient_id]
        active = c[c.description.str.contains("disorder") & (c.start_date < z)
                   & (c.stop_date.isna() | c.stop_date.map(lambda v: v is not None and v >= z))]
        m = M[M.patient_id == st.patient_id]
        mact = m[(m.start_date <= z) & (m.stop_date.isna() | m.stop_date.map(lambda v: v is not None and v > z))]
        o = O[(O.patient_id == st.patient_id) & (O.date <= z)]
        latest = max(float(v) for v in o[o.date == o.date.max()].value) if len(o) else None
        r = got_c[st.stay_id]
        assert r.active_conditions == len(active)
        assert r.has_diabetes == int(((c.code == "44054006") & (c.start_date < z)).any())
        assert got_m[st.stay_id] == len(mact)
        assert (None if r.latest_a1c is None else float(r.latest_a1c)) == latest
