"""Property test: on random small fleets the report equals a direct,
row-by-row computation of its rule.

The generated readings are made up: a few vehicles, second-granular and
millisecond timestamps (so ties and cross-second gaps occur), NULL values,
NULL timestamps, exact repeats, days that straddle midnight, and vehicle
records with repeated, empty and NULL types.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.operators import cadence

DAY_MS = 86_400_000
BASE = 1_793_577_600_000

vehicle_ids = st.sampled_from(["a", "b", "c", "d"])
types = st.sampled_from(["truck", "van", "", None, "Truck"])
stamps = st.one_of(st.none(), st.integers(0, 2 * DAY_MS).map(lambda x: BASE + x),
                   st.integers(0, 4).map(lambda x: BASE + DAY_MS - 1000 + x * 999))
values = st.one_of(st.none(), st.sampled_from([1.0, 2.0, float("nan")]))
readings = st.lists(st.tuples(vehicle_ids, stamps, values), min_size=0, max_size=40)
vehicles = st.lists(st.tuples(vehicle_ids, st.sampled_from(["n1", "n2", None]), types), min_size=0, max_size=8)


def brute_force(rs, vs):
    """The report rule applied row by row."""
    def key(v):
        return ("nan",) if isinstance(v, float) and math.isnan(v) else v
    distinct = {(vid, ts, key(val)): (vid, ts, val) for vid, ts, val in rs}.values()
    pairs = {(vid, (t if t != "" else None)) for vid, _, t in vs if vid is not None}
    groups = defaultdict(list)
    kept_types = set()
    for vid, ts, val in distinct:
        if val is None or vid is None:
            continue
        for pvid, ptype in pairs:
            if pvid != vid:
                continue
            kept_types.add(ptype)
            day = None if ts is None else (ts // 1000) // 86400
            groups[(day, vid, ptype)].append(ts)
    per_vehicle = defaultdict(list)
    for (day, vid, ptype), tss in groups.items():
        per_vehicle[(vid, ptype)]  # every kept vehicle gets an entry
        if day is None:
            continue
        secs = sorted(t // 1000 for t in tss)
        per_vehicle[(vid, ptype)].extend(b - a for a, b in zip(secs, secs[1:]))
    by_type = defaultdict(list)
    for (vid, ptype), gaps in per_vehicle.items():
        if gaps:
            by_type[ptype].append(sum(gaps) / len(gaps))
    return {t: (sum(by_type[t]) / len(by_type[t]) if by_type[t] else None) for t in kept_types}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rs=readings, vs=vehicles)
def test_report_matches_rule(spark, rs, vs):
    r = spark.createDataFrame(rs, "vehicle_id string, timestamp long, sensor_value double")
    v = spark.createDataFrame(vs, "vehicle_id string, vehicle_name string, vehicle_type string")
    got = {row.vehicle_type: row.average_time for row in cadence.average_time_by_type(r, v).collect()}
    want = brute_force(rs, vs)
    assert set(got) == set(want)
    for t, value in want.items():
        if value is None:
            assert got[t] is None
        else:
            assert math.isclose(got[t], value, rel_tol=1e-12)
