"""Trailing history and trend labels against a plain-Python statement of the rules,
on random series with gaps, zeros and repeated values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sharecast.operators import panel as po

THRESHOLD = 0.02


def _expected(shares):
    out = []
    for i, s in enumerate(shares):
        prev = [x for x in shares[max(0, i - 3):i] if x > 0]
        h = sum(prev) / len(prev) if prev else None
        count = sum(1 for x in shares[max(0, i - 3):i] if x > 0) if i >= 2 else None
        if h is None:
            label = "new" if s > 0 else "not_present"
        elif s == 0 and h > 0:
            label = "disappeared"
        elif abs(s - h) <= THRESHOLD:
            label = "stable"
        elif s > h:
            label = "growth"
        else:
            label = "decline"
        out.append((h, count, label))
    return out


share_values = st.sampled_from([0.0, 0.0, 0.01, 0.25, 0.26, 0.5, 0.51, 0.6, 1.0])
series = st.lists(share_values, min_size=1, max_size=9)
months = st.lists(st.integers(1, 36), min_size=9, max_size=9, unique=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=series, b=series, gaps=months)
def test_history_and_labels_follow_the_rules(spark, a, b, gaps):
    days = sorted(dt.date(2022 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in gaps)
    rows = [("P", "AAA", "BBB", d, s) for d, s in zip(days, a)]
    rows += [("Q", "AAA", "BBB", d, s) for d, s in zip(days, b)]
    df = spark.createDataFrame(rows, "product string, origin_city string, destination_city string, "
                                     "date date, weight_share double")
    got = {(r["product"], r["date"]): r for r in po.trend_history(df, THRESHOLD).collect()}
    for product, shares in (("P", a), ("Q", b)):
        for d, (h, count, label) in zip(days, _expected(shares)):
            r = got[(product, d)]
            assert r["product_trend"] == label
            assert r["active_count_ma3"] == count
            if h is None:
                assert r["weight_share_ma3"] is None
            else:
                assert abs(r["weight_share_ma3"] - h) < 1e-12


values = st.lists(st.one_of(st.none(), st.sampled_from([-2.5, -1.0, 0.0, 0.0, 0.3, 1.0, 7.0]),
                            st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=60)
