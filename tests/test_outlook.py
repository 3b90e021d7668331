"""Predicting who buys again and for how much, on made-up sales."""

import datetime as dt
import random

import numpy as np
import pytest

from ledgerlens.operators import outlook as O
from tests.fixtures import _line, sales_frame


def _history():
    """Half of 120 customers buy every month, the others stop after a random one; everybody spends more in winter."""
    rng = random.Random(8)
    lines = []
    for i in range(120):
        size, stop = rng.uniform(10, 200), 36 if i % 2 else rng.randint(3, 36)
        for m in range(stop):
            season = 2.0 if m % 12 in (9, 10, 11) else 1.0
            lines.append(_line(f"I{i}-{m}", f"c{i}", f"{2021 + m // 12}-{m % 12 + 1:02d}-11", "Rice", 1, round(size * season, 2)))
    return lines


def _predict(spark, lines):
    sales = sales_frame(spark, lines)
    month = O.next_month(sales) - O.HORIZON
    return {r.client_name: r for r in O.predict(O.monthly_activity(sales), month).collect()}


def test_finds_who_returns_and_the_season(spark):
    found = _predict(spark, _history())
    rows = list(found.values())
    returned = np.array([r.bought_later for r in rows])
    chance = np.array([r.probability for r in rows])
    assert len(rows) == 120 and chance[returned].min() > chance[~returned].mean()
    assert abs(chance.mean() - returned.mean()) < 0.1
    error = np.mean([abs(r.expected_amount - r.later_amount) for r in rows])
    assert error < 0.7 * np.mean([abs(r.baseline_amount - r.later_amount) for r in rows])


def test_later_lines_change_no_prediction(spark):
    lines = _history()
    cut = dt.datetime(2023, 10, 1)
    changed = [line for line in lines if line[1] < cut] + [_line("X", "c0", "2023-12-01", "Tofu", 9, 1e6), _line("Y", "new", "2023-10-01", "Tofu", 9, 5)]
    before, after = _predict(spark, lines), _predict(spark, changed)
    assert before.keys() == after.keys()
    assert all((r.probability, r.expected_amount) == (after[c].probability, after[c].expected_amount) for c, r in before.items())
    assert after["c0"].later_amount == 1e6 and not after["c1"].bought_later


def test_examples_equal_brute_force(spark):
    rng = random.Random(2)
    lines = [
        _line(f"I{rng.randint(1, 60)}", f"c{rng.randint(1, 5)}", f"{rng.choice((2022, 2023))}-{rng.randint(1, 12):02d}-03", "Rice", 1, rng.randint(-5, 50))
        for _ in range(150)
    ]
    lines.append(("I0", dt.datetime(2022, 1, 1), None, "Rice", "Each", 1.0, 5.0))
    lines.append(("I0", dt.datetime(2022, 1, 1), "c1", "Rice", "Each", 1.0, None))
    cuts = [2023 * 12 + 9, 2023 * 12, 2022 * 12 + 1]
    found = {(r.client_name, r.cut): r for r in O.examples(O.monthly_activity(sales_frame(spark, lines)), cuts).collect()}
    expected = set()
    for cut in cuts:
        for client in {x[2] for x in lines} - {None}:
            ages = [(cut - (x[1].year * 12 + x[1].month - 1), x) for x in lines if x[2] == client]
            past = [(age, x) for age, x in ages if age > 0]
            if not past:
                continue
            expected.add((client, cut))
            row = found[client, cut]
            tenure = max(age for age, _ in past)
            later = [x[6] or 0 for age, x in ages if -O.HORIZON < age <= 0]
            assert (row.tenure, row.gap) == (tenure, min(age for age, _ in past))
            assert row.invoices == len({(age, x[0]) for age, x in past})
            assert row.baseline_amount == pytest.approx(3 * sum(x[6] or 0 for _, x in past) / tenure)
            assert row.rate_6 == pytest.approx(3 * sum(x[6] or 0 for age, x in past if age <= 6) / min(6, tenure))
            assert (row.bought_later, row.later_amount) == (bool(later), pytest.approx(sum(later)))
    assert found.keys() == expected


def test_cuts_multiply_no_rows_before_the_shuffle(spark):
    activity = O.monthly_activity(sales_frame(spark, _history()))
    plan = O.examples(activity, [2023 * 12, 2022 * 12])._jdf.queryExecution().sparkPlan().toString()
    # The plan is written from the last step to the first: customers are grouped, then meet the cuts.
    assert "Generate" in plan and "Aggregate" not in plan[: plan.index("Generate")]


@pytest.mark.parametrize("days, customers", [([], 0), (["2024-05-01"], 0), (["2024-02-01", "2024-05-01"], 1), (["2023-01-01", "2024-05-01"], 1)])
def test_short_histories(spark, days, customers):
    found = _predict(spark, [_line("I", "c", day, "Rice", 1, 5) for day in days])
    assert len(found) == customers
    assert all(0 <= r.probability <= 1 and np.isfinite(r.expected_amount) for r in found.values())
