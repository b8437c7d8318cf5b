"""Score drift against a brute-force computation on small tables built here."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from quadmargin.operators import drift


def _brute_force(pdf: pd.DataFrame, baseline_days: int, bins: int) -> dict:
    out = {}
    for model, g in pdf.groupby("model_id"):
        first = g["day"].min()
        base = g[g["day"] < first + dt.timedelta(days=baseline_days)]["score"].to_numpy()
        # the smallest score whose cumulative share reaches each decile
        edges = np.quantile(base, [k / bins for k in range(1, bins)], method="inverted_cdf")

        def ranges(scores):
            return np.array([int(np.sum(edges < v)) for v in scores])

        q = np.bincount(ranges(base), minlength=bins) / len(base)
        for day, h in g.groupby("day"):
            p = np.bincount(ranges(h["score"].to_numpy()), minlength=bins) / len(h)
            pf, qf = np.maximum(p, drift.SHARE_FLOOR), np.maximum(q, drift.SHARE_FLOOR)
            out[(model, day)] = (len(h), len(base), float(np.sum((pf - qf) * np.log(pf / qf))))
    return out


def test_population_stability_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    start = dt.date(2026, 3, 1)
    rows = []
    # model 1: steady for two weeks, then shifted upwards
    for k in range(21):
        shift = 0.0 if k < 14 else 1.5
        rows += [(1, start + dt.timedelta(days=k), float(v)) for v in rng.normal(shift, 1.0, size=40)]
    # model 2: coarse scores with many ties, a day with one row, a day above every baseline score
    for k in range(9):
        rows += [(2, start + dt.timedelta(days=k + 3), float(v)) for v in rng.integers(0, 4, size=25)]
    rows.append((2, start + dt.timedelta(days=15), 1.0))
    rows += [(2, start + dt.timedelta(days=16), 9.0)] * 5
    # model 3: one day only, so every day is baseline
    rows += [(3, start, float(v)) for v in rng.uniform(size=30)]
    pdf = pd.DataFrame(rows, columns=["model_id", "day", "score"])

    got = drift.population_stability(spark.createDataFrame(pdf), ["model_id"]).collect()
    want = _brute_force(pdf, 7, 10)
    assert {(r["model_id"], r["day"]) for r in got} == set(want)
    for r in got:
        n, nb, psi = want[(r["model_id"], r["day"])]
        assert (r["rows"], r["baseline_rows"]) == (n, nb)
        assert math.isclose(r["psi"], psi, rel_tol=1e-9, abs_tol=1e-12), (r, psi)

    by_key = {(r["model_id"], r["day"]): r["psi"] for r in got}
    assert by_key[(3, start)] < 1e-12
    assert by_key[(1, start + dt.timedelta(days=20))] > 0.25
    assert by_key[(2, start + dt.timedelta(days=16))] > 1.0
