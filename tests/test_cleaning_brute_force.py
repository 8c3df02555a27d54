"""The experiment cleaning on random logs agrees with a plain-Python reading of its rules."""

import datetime as dt
import random

import pytest

from funnelcast import jobs
from tests.builders import write_root

PAIRS = {("control", "old_page"), ("treatment", "new_page")}
# made-up label variants for the test, valid ones included
GROUPS = ["control", "treatment", "Control", "treatment ", None]
PAGES = ["old_page", "new_page", "New_Page", None]
COUNTRY_VALUES = ["US", "UK", "CA", "us", None]


def random_log(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for _ in range(400):
        uid = rnd.choice(list(range(1, 60)) + [None])
        ts = None if rnd.random() < 0.08 else base + dt.timedelta(hours=rnd.randint(0, 30))  # many ties
        g = rnd.choice(GROUPS) if rnd.random() < 0.2 else rnd.choice(["control", "treatment"])
        if rnd.random() < 0.85:
            p = "old_page" if g == "control" else "new_page"
        else:
            p = rnd.choice(PAGES)
        rows.append((uid, ts, g, p, rnd.randint(0, 1)))
    rows += rnd.sample(rows, 20)  # exact repeats
    countries = [(rnd.randint(1, 70), rnd.choice(COUNTRY_VALUES)) for _ in range(80)]
    return rows, countries


def brute_force(rows, countries):
    valid = [r for r in rows if r[0] is not None and (r[2], r[3]) in PAIRS]
    arms = {}
    for r in valid:
        arms.setdefault(r[0], set()).add(r[2])
    out = {}
    for uid, seen in arms.items():
        if len(seen) > 1:
            continue
        mine = [r for r in valid if r[0] == uid]
        first = min(mine, key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[4]))
        values = {c for u, c in countries if u == uid and c is not None}
        country = values.pop() if len(values) == 1 else "Unknown"
        out[uid] = (first[2], first[3], first[4], country)
    later = sum(len([r for r in valid if r[0] == u]) - 1 for u in out)
    contaminated = [u for u, s in arms.items() if len(s) > 1]
    return out, later, contaminated


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_results_match_brute_force(spark, seed):
    rows, countries = random_log(seed)
    root = write_root(spark, {"ab_exposures": rows, "user_countries": countries})
    want, later, contaminated = brute_force(rows, countries)
    got = {r.user_id: (r.experiment_group, r.landing_page, r.converted, r.country)
           for r in jobs.experiment_results(spark, root).collect()}
    assert got == want
    a = jobs.cleaning_attrition(spark, root).collect()[0]
    assert (a.later_rows, a.clean_users, a.contaminated_users) == (later, len(want), len(contaminated))
    assert a.raw_rows == len(rows) and a.null_id_rows == sum(r[0] is None for r in rows)
