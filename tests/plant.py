"""Small hand-made plants for tests: every table built in memory from literal rows.

All rows here are invented for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from millgain.schemas import INPUT_TAGS, ISSUED, LIMITS_TAGS, RECOM_IMPLEMENTED, UNITS
from millgain.sources.tables import PlantTables

DAY = datetime(2024, 1, 1)


def at(hhmm: str, day: int = 0) -> datetime:
    h, m = hhmm.split(":")
    return DAY + timedelta(days=day, hours=int(h), minutes=int(m))


def units_rows():
    return [(u, f"TPH_{u}", "MUN" if u == 13 else f"M{u}") for u in range(1, 14)]


def limits_rows():
    return [(f"TPH_{u}", f"LL_{u}", f"HL_{u}", u) for u in range(1, 14)]


def make_plant(spark, readings, issued_times, implemented, limits=None, units=None) -> PlantTables:
    """Build plant tables from (tag, ts, value) readings, issue times and
    (id, created_at, updated_at, n_molino, entre_limites) operator rows."""
    issued = [(i + 1, t, None, None, None, None) for i, t in enumerate(issued_times)]
    impl = [(i, c, u, None, None, n, f) for i, c, u, n, f in implemented]
    return PlantTables(
        input_tags=spark.createDataFrame(readings, INPUT_TAGS),
        limits_tags=spark.createDataFrame(limits if limits is not None else limits_rows(), LIMITS_TAGS),
        units=spark.createDataFrame(units if units is not None else units_rows(), UNITS),
        issued=spark.createDataFrame(issued, ISSUED),
        recom_implemented=spark.createDataFrame(impl, RECOM_IMPLEMENTED),
    )


def with_high_limits(readings, value_for_tag):
    """Add one high-limit sample at every throughput sample's instant."""
    out = list(readings)
    for tag, ts, _ in readings:
        u = tag.split("_")[1]
        out.append((f"HL_{u}", ts, value_for_tag(int(u))))
    return out


# The hand-worked plant: one shift with two scored units, one placeholder
# pair, one shift with nothing actionable, and a withheld last shift.
GOLDEN_ISSUED = [at(x) for x in ("00:30", "02:00", "02:00", "03:00", "05:00", "13:00", "17:00")]
GOLDEN_IMPLEMENTED = [
    (1, at("00:30"), at("00:40"), 1, False),
    (2, at("02:00"), at("02:20"), 1, False),
    (3, at("02:00"), at("02:40"), 1, False),
    (4, at("02:00"), at("02:05"), 1, True),
    (5, at("02:00"), at("02:00"), 13, None),
    (6, at("02:00"), at("02:10"), 9, False),
    (7, at("02:00"), at("02:10"), 2, False),
    (8, at("03:30"), at("03:35"), 1, False),
    (9, at("13:00"), at("13:10"), 1, True),
    (10, at("17:00"), at("17:10"), 1, False),
]
_TPH = {
    1: [("00:59", 500), ("01:00", 170), ("01:05", 180), ("01:10", 190), ("01:20", 155), ("01:35", 300),
        ("02:00", 200), ("02:10", 400), ("02:20", 200), ("02:50", 210), ("03:20", 220), ("03:21", 500)],
    13: [("01:30", 800), ("01:45", 700), ("02:00", 820), ("02:30", 780), ("03:00", 790)],
    9: [("01:30", 160), ("02:30", 190)],
    2: [("01:30", 180)],
}


def golden_readings(extra=()):
    tph = [(f"TPH_{u}", at(t), float(v)) for u, rows in _TPH.items() for t, v in rows]
    rows = with_high_limits(tph, lambda u: 1000.0 if u == 13 else 200.0)
    rows = [r for r in rows if not (r[0] == "HL_1" and r[1] == at("01:35"))]
    return rows + list(extra)


def golden_plant(spark, extra_readings=()):
    return make_plant(spark, golden_readings(extra_readings), GOLDEN_ISSUED, GOLDEN_IMPLEMENTED)
