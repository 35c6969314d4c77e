"""What is kept of each window: a few sums per anchor, whatever the sampling, that give the same groups as minute sums."""

from datetime import timedelta

import pytest

from compare import diff_rows
from millgain.operators import windows as win
from millgain.plans.shift_report import ShiftReport
from plant import at, make_plant, with_high_limits


def scoring(spark, every_seconds):
    """One anchor whose response crosses midnight, with made-up readings from 22:00 to 01:00."""
    times = [at("22:00") + timedelta(seconds=s) for s in range(0, 3 * 3600, every_seconds)]
    readings = with_high_limits([("TPH_1", t, 200.0 + i % 7) for i, t in enumerate(times)], lambda u: 300.0)
    issued = [at("23:15"), at("05:00", 1)]
    return ShiftReport(make_plant(spark, readings, issued, [(1, at("23:15"), at("23:20"), 1, False)])).scoring


@pytest.mark.parametrize("block", [7, 50, 60])
def test_slots_give_the_groups_of_minutes(spark, block):
    s = scoring(spark, 45)
    by_minute = win.window_groups(s.minutes, block).collect()
    assert len(by_minute) > 5
    assert not diff_rows([tuple(r) for r in by_minute], [tuple(r) for r in s.groups(block).collect()])


def test_sums_per_anchor_do_not_grow_with_the_sampling(spark):
    kept = {every: win.slot_sums(scoring(spark, every).windowed, 60).count() for every in (300, 10)}
    # Five quarter-hours of the lookback and two hours of the response.
    assert kept == {300: 7, 10: 7}
