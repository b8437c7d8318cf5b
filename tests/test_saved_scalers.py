"""Scoring with stored scalers, and threshold choice, against plain Python over the same tables."""

import datetime as dt
import math

from quadmargin.plans import evaluation, serving
from quadmargin.sources.tables import read_table


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_requests_are_scaled_by_their_model(spark, sf0001):
    plain = {r.request_id: r for r in serving.score_requests_batch(spark, sf0001).collect()}
    models = {r.model_id: r for r in read_table(spark, sf0001, "models").collect()}
    stats = {(r.model_id, r.pos): (r["mean"], r["std"]) for r in read_table(spark, sf0001, "model_scalers").collect()}
    terms = {(r.model_id, r.term, r.i, r.j): r.value for r in read_table(spark, sf0001, "model_terms").collect()}
    vectors = {r.request_id: r.features for r in read_table(spark, sf0001, "score_requests").collect()}
    found = serving.scaler_saved_scoring(spark, sf0001).collect()
    assert len(found) == len(plain) and len({r.status for r in found}) > 2
    for r in found:
        before, model = plain[r.request_id], models.get(r.model_id)
        if before.status not in ("ok", "retired"):
            assert (r.status, r.score, r.prediction) == (before.status, None, None)
            continue
        x, s = vectors[r.request_id], model.settings
        use_mean, use_std = bool(s and s.scaled_mean), bool(s and s.scaled_std)
        if use_mean or use_std:
            if {p for m, p in stats if m == r.model_id} != set(range(len(x))):
                assert (r.status, r.layout, r.score, r.prediction) == ("no_scaler", None, None, None)
                continue
            x = [v - stats[r.model_id, p][0] * use_mean for p, v in enumerate(x)]
            if use_std:
                x = [v / stats[r.model_id, p][1] if stats[r.model_id, p][1] else 0.0 for p, v in enumerate(x)]
        d = model.num_features
        score = terms.get((r.model_id, "b", None, None), 0.0) + sum(
            terms.get((r.model_id, "A", i, j), 0.0) * x[i] * x[len(x) - d + j] for i in range(d) for j in range(d))
        assert r.status == before.status and _close(r.score, score)
        assert r.prediction == (1.0 if r.score >= (model.threshold or 0.0) else -1.0)


def test_thresholds_are_chosen_on_outcomes_known_by_the_cutoff(spark, sf0001):
    cutoff = dt.datetime(2026, 9, 1)
    models = {r.model_id: r.threshold or 0.0 for r in read_table(spark, sf0001, "models").collect()}
    rows = {}
    for r in evaluation._evaluation_rows(spark, sf0001).collect():
        tuning, later = rows.setdefault(r.model_id, ([], []))
        if r.scored_at >= cutoff:
            later.append((r.score, r.positive))
        elif r.labeled_at is not None and r.labeled_at < cutoff:
            tuning.append((r.score, r.positive))

    def f1(pairs, threshold):
        tp = sum(p for s, p in pairs if s >= threshold)
        return 2 * tp / (sum(s >= threshold for s, _ in pairs) + sum(p for _, p in pairs)) if tp else 0.0

    found = {r.model_id: r for r in evaluation.threshold_refresh(spark, sf0001).collect()}
    assert found and set(found) == {m for m, (a, b) in rows.items() if a and b}
    for m, r in found.items():
        tuning, later = rows[m]
        best = max((f1(tuning, s), s) for s in {s for s, _ in tuning})[1]
        assert (r.n_tuning, r.n_later, r.new_threshold) == (len(tuning), len(later), best)
        assert r.current_threshold == models.get(m, 0.0)
        assert _close(r.current_f1, f1(later, r.current_threshold)) and _close(r.new_f1, f1(later, best))
