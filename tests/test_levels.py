"""Level shifts against all possible cuts of short invented histories, and daily medians against SQL."""

import math
import random
from itertools import groupby

import numpy as np
import pytest
from compare import duck_rows

from millgain.plans import duckdb_sql, levels


def _all_cuts(n, least):
    if n >= least:
        yield (n,)
    for first in range(least, n - least + 1):
        for rest in _all_cuts(n - first, least):
            yield (first, *rest)


def _best(values, least=7):
    """Lengths of the periods, by the total of every possible cut."""
    n, mean = len(values), sum(values) / len(values)
    if n < 2 * least:
        return (n,)
    charge = 2 * sum((v - mean) ** 2 for v in values) / n * math.log(n)

    def total(cut):
        cost, at = 0.0, 0
        for length in cut:
            part = values[at: at + length]
            cost += sum((v - sum(part) / length) ** 2 for v in part) + charge
            at += length
        return round(cost, 6), len(cut)
    return min(_all_cuts(n, least), key=total)


def test_periods_same_as_trying_every_cut():
    rnd = random.Random(4)
    cases = [[5.1] * 30, [1.0] * 13, [1.0] * 6 + [9.0] * 7, [1.0] * 7 + [9.0] * 7, [3.0]]
    for _ in range(60):
        steps = [rnd.choice((800, 850, 1000)) for _ in range(4)]
        cases.append([rnd.gauss(steps[i * 4 // 34], 20) for i in range(rnd.randint(12, 34))])
    lengths = [tuple(len(list(days)) for _, days in groupby(levels.cut_periods(np.array(case)))) for case in cases]
    assert lengths == [_best(case) for case in cases]
    assert {len(cut) for cut in lengths} >= {1, 2, 3}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_level_shifts_of_stored_tables(spark, request, tables):
    path = request.getfixturevalue(tables)
    history = {}
    for unit, day, level in sorted(duck_rows(duckdb_sql.DAILY_LEVELS_SQL, path)[1]):
        history.setdefault(unit, []).append((day, level))
    expected = []
    for unit, days in history.items():
        at, before = 0, None
        for length in _best([level for _, level in days]) if len(days) < 40 else ():
            part = days[at: at + length]
            level = sum(value for _, value in part) / length
            expected.append((unit, part[0][0], part[-1][0], length, level, before and level - before))
            at, before = at + length, level
    found = sorted(tuple(r) for r in levels.throughput_level_shifts(spark, path).collect())
    assert expected and len(found) == len(expected)
    for row, wanted in zip(found, expected):
        assert row[:4] == wanted[:4] and row[4:] == pytest.approx(wanted[4:])
