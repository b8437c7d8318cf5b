"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over views named after the input
tables (``examples``, ``models``, ...).  They restate the definitions the
brute-force way (windows over whole groups, joins against the sparse terms)
and are used by the tests to check the Spark jobs, which compute the same
results with scalable plans.  Scores are compared with a tolerance, since
summation order differs.
"""

# --------------------------------------------------------------- building blocks

_CURRENT = """
d AS (SELECT DISTINCT example_id, source, revision, label, features, event_time, ingested_at, meta FROM examples),
r AS (SELECT *, rank() OVER (PARTITION BY example_id ORDER BY revision DESC, ingested_at DESC) AS rk FROM d),
t AS (SELECT * FROM r WHERE rk = 1),
ties AS (SELECT example_id FROM d GROUP BY example_id, revision, ingested_at HAVING count(*) > 1),
conflict AS (SELECT DISTINCT example_id FROM ties),
cur AS (SELECT example_id, source, revision, label, features, event_time, ingested_at, meta
        FROM t WHERE example_id NOT IN (SELECT example_id FROM conflict))
"""

_VALID = _CURRENT + """,
val AS (
  SELECT example_id, lower(trim(source)) AS source_key,
         CASE WHEN label = 1 THEN 1.0 WHEN label = -1 OR label = 0 THEN -1.0 END AS y,
         CASE WHEN len(features) = 5 THEN 'quadratic' WHEN len(features) = 10 THEN 'paired' END AS layout,
         CASE WHEN label IS NULL THEN 'null_label'
              WHEN NOT (label = 1 OR label = -1 OR label = 0) THEN 'bad_label'
              WHEN features IS NULL THEN 'null_features'
              WHEN len(features) <> 5 AND len(features) <> 10 THEN 'bad_length'
              WHEN NOT list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))) THEN 'non_finite'
         END AS reason,
         features, event_time
  FROM cur),
usable AS (SELECT * FROM val WHERE reason IS NULL),
split AS (
  SELECT *, ('0x' || substr(md5('42:' || example_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u FROM usable),
train_q AS (SELECT * FROM split WHERE u < 0.7 AND layout = 'quadratic'),
stats AS (
  SELECT p.pos, count(*)::BIGINT AS n, avg(features[p.pos + 1]) AS mean, stddev_samp(features[p.pos + 1]) AS std
  FROM train_q, range(5) p(pos) GROUP BY p.pos),
scaled AS (
  SELECT s.example_id, s.source_key, s.y, s.u,
         list(CASE WHEN st.std IS NULL OR st.std = 0 THEN 0.0 ELSE (s.features[st.pos + 1] - st.mean) / st.std END
              ORDER BY st.pos) AS x
  FROM split s, stats st WHERE s.layout = 'quadratic' GROUP BY s.example_id, s.source_key, s.y, s.u)
"""

_TERMS = """
terms AS (SELECT DISTINCT model_id, term, i, j, value FROM model_terms),
a_terms AS (SELECT t.model_id, t.i, t.j, t.value FROM terms t JOIN models m USING (model_id)
            WHERE t.term = 'A' AND t.i >= 0 AND t.j >= 0 AND t.i < m.num_features AND t.j < m.num_features),
b_terms AS (SELECT model_id, max(value) AS b FROM terms WHERE term = 'b' GROUP BY model_id)
"""

_CLEAN = """
clean AS (
  SELECT prediction_id, any_value(model_id) AS model_id, any_value(source) AS source, any_value(score) AS score,
         max(label) AS label, any_value(scored_at) AS scored_at, max(labeled_at) AS labeled_at
  FROM prediction_log GROUP BY prediction_id
  HAVING count(DISTINCT (model_id, source, score, scored_at)) = 1 AND count(DISTINCT label) <= 1),
ev AS (SELECT *, label = 1 AS positive FROM clean WHERE label IN (-1, 0, 1) AND isfinite(score))
"""


def _thresholds(keys: str) -> str:
    return f"""
c AS (SELECT {keys}, score AS threshold, sum(positive::INT)::BIGINT AS pos_at, sum((NOT positive)::INT)::BIGINT AS neg_at
      FROM ev GROUP BY {keys}, score),
tt AS (SELECT {keys}, threshold,
              (sum(pos_at) OVER w)::BIGINT AS tp, (sum(neg_at) OVER w)::BIGINT AS fp, pos_at, neg_at,
              (row_number() OVER w)::INT AS rk,
              (sum(pos_at) OVER (PARTITION BY {keys}))::BIGINT AS P, (sum(neg_at) OVER (PARTITION BY {keys}))::BIGINT AS N
       FROM c WINDOW w AS (PARTITION BY {keys} ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
roc AS (
  SELECT {keys}, 0 AS point_index, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tt WHERE rk = 1
  UNION ALL
  SELECT {keys}, rk, threshold, CASE WHEN N = 0 THEN 0.0 ELSE fp / N END, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END FROM tt
  UNION ALL
  SELECT {keys}, max(rk) + 1, NULL::DOUBLE, 1.0, 1.0 FROM tt GROUP BY {keys}),
pr AS (
  SELECT {keys}, 0 AS point_index, NULL::DOUBLE AS threshold, 0.0 AS recall, tp / (tp + fp) AS precision FROM tt WHERE rk = 1
  UNION ALL
  SELECT {keys}, rk, threshold, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END, tp / (tp + fp) FROM tt),
roc_area AS (
  SELECT {keys}, sum(coalesce((fpr - pf) * (tpr + pt) / 2, 0)) AS area_under_roc FROM (
    SELECT *, lag(fpr) OVER (PARTITION BY {keys} ORDER BY point_index) AS pf,
              lag(tpr) OVER (PARTITION BY {keys} ORDER BY point_index) AS pt FROM roc) GROUP BY {keys}),
pr_area AS (
  SELECT {keys}, sum(coalesce((recall - pr_) * (precision + pp) / 2, 0)) AS area_under_pr FROM (
    SELECT *, lag(recall) OVER (PARTITION BY {keys} ORDER BY point_index) AS pr_,
              lag(precision) OVER (PARTITION BY {keys} ORDER BY point_index) AS pp FROM pr) GROUP BY {keys}),
counts AS (SELECT {keys}, count(*)::BIGINT AS n, sum(positive::INT)::BIGINT AS positives,
                  sum((NOT positive)::INT)::BIGINT AS negatives FROM ev GROUP BY {keys})
"""


_CLASSIFIED = _CLEAN + """,
thr AS (SELECT model_id, coalesce(threshold, 0.0) AS t FROM models),
cls AS (SELECT e.model_id, coalesce(thr.t, 0.0) AS threshold,
               CASE WHEN positive THEN 1.0 ELSE -1.0 END AS true_class,
               CASE WHEN score >= coalesce(thr.t, 0.0) THEN 1.0 ELSE -1.0 END AS predicted_class
        FROM ev e LEFT JOIN thr USING (model_id)),
conf AS (SELECT model_id, true_class, predicted_class, count(*)::BIGINT AS rows FROM cls GROUP BY ALL),
tot AS (SELECT model_id, sum(rows) AS n FROM conf GROUP BY model_id),
per_true AS (SELECT model_id, true_class AS c, sum(rows) AS n_c,
                    sum(CASE WHEN predicted_class = true_class THEN rows ELSE 0 END) AS hit FROM conf GROUP BY ALL),
per_pred AS (SELECT model_id, predicted_class AS c, sum(rows) AS pred_c FROM conf GROUP BY ALL),
per_class AS (
  SELECT t.model_id, t.c, t.n_c::DOUBLE AS n_c, tot.n::DOUBLE AS n, t.hit::DOUBLE AS hit, coalesce(p.pred_c, 0)::DOUBLE AS pred_c
  FROM per_true t JOIN tot USING (model_id) LEFT JOIN per_pred p ON p.model_id = t.model_id AND p.c = t.c),
metrics AS (
  SELECT model_id, any_value(n)::BIGINT AS n, sum(hit)::BIGINT AS correct, sum(hit) / any_value(n) AS accuracy,
         sum(n_c / n * CASE WHEN pred_c = 0 THEN 0.0 ELSE hit / pred_c END) AS weighted_precision,
         sum(n_c / n * (hit / n_c)) AS weighted_recall,
         sum(n_c / n * CASE WHEN (CASE WHEN pred_c = 0 THEN 0.0 ELSE hit / pred_c END) + hit / n_c = 0 THEN 0.0
                            ELSE 2 * (CASE WHEN pred_c = 0 THEN 0.0 ELSE hit / pred_c END) * (hit / n_c)
                                 / ((CASE WHEN pred_c = 0 THEN 0.0 ELSE hit / pred_c END) + hit / n_c) END) AS weighted_f1,
         sum(n_c / n * (hit / n_c)) AS weighted_tpr,
         sum(n_c / n * CASE WHEN n - n_c = 0 THEN 'nan'::DOUBLE ELSE (pred_c - hit) / (n - n_c) END) AS weighted_fpr
  FROM per_class GROUP BY model_id)
"""

# ------------------------------------------------------------------ examples

EXAMPLES_CURRENT = f"WITH {_CURRENT} SELECT * FROM cur"

VALIDATE_EXAMPLES = f"WITH {_VALID} SELECT * FROM val"

QUARANTINE_SUMMARY = f"""WITH {_VALID},
src AS (SELECT example_id, min(lower(trim(source))) AS source_key FROM examples GROUP BY example_id),
bad AS (SELECT example_id, source_key, reason FROM val WHERE reason IS NOT NULL
        UNION ALL SELECT example_id, source_key, 'conflict' FROM conflict JOIN src USING (example_id))
SELECT source_key, reason, count(*)::BIGINT AS rows FROM bad GROUP BY ALL"""

LABEL_BALANCE_BY_SOURCE = f"""WITH {_VALID}
SELECT source_key, layout, count(*)::BIGINT AS rows, sum((y = 1)::INT)::BIGINT AS positives,
       sum((y = -1)::INT)::BIGINT AS negatives, sum((y = 1)::INT) / count(*) AS positive_share
FROM usable GROUP BY ALL"""

FEATURE_LAYOUT = f"""WITH {_VALID}
SELECT example_id, layout,
       CASE WHEN layout = 'quadratic' THEN features ELSE features[1:5] END AS x1,
       CASE WHEN layout = 'quadratic' THEN features ELSE features[6:10] END AS x2
FROM usable"""

INFER_NUM_FEATURES = f"""WITH {_VALID}
SELECT count(*)::BIGINT AS rows, min(len(features))::INT AS min_length, max(len(features))::INT AS max_length,
       CASE WHEN min(len(features)) = max(len(features)) THEN min(len(features)) END::INT AS num_features
FROM usable"""

TRAIN_TEST_SPLIT = f"""WITH {_VALID}
SELECT example_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS split FROM split"""

SCALER_FIT = f"WITH {_VALID} SELECT pos::INT AS pos, n, mean, std FROM stats"

SCALER_TRANSFORM = f"WITH {_VALID} SELECT example_id, x AS features FROM scaled"

LABELED_PAIRS = """
WITH p AS (
  SELECT pair_id, CASE WHEN label = 1 THEN 1.0 WHEN label = -1 OR label = 0 THEN -1.0 END AS y, "left", "right"
  FROM pair_examples),
q AS (
  SELECT *, coalesce(y IS NOT NULL
         AND len("left") = 4 AND list_bool_and(list_transform("left", lambda v: v IS NOT NULL AND isfinite(v)))
         AND len("right") = 4 AND list_bool_and(list_transform("right", lambda v: v IS NOT NULL AND isfinite(v))), false) AS usable
  FROM p)
SELECT pair_id, y, usable, CASE WHEN usable THEN "left" END AS x1, CASE WHEN usable THEN "right" END AS x2,
       CASE WHEN usable THEN list_concat("left", "right") END AS features
FROM q"""

# ------------------------------------------------------------- stored models

_SCALED_ROWS_AND_MODELS = f"""WITH {_VALID}, {_TERMS},
qm AS (SELECT model_id FROM models WHERE layout = 'quadratic' AND num_features = 5),
rows AS (SELECT example_id, y, x FROM scaled WHERE u < 0.7),
sc AS (
  SELECT r.example_id, qm.model_id, any_value(r.y) AS y,
         coalesce(sum(a.value * r.x[a.i + 1] * r.x[a.j + 1]), 0) + coalesce(any_value(bt.b), 0) AS score
  FROM rows r CROSS JOIN qm LEFT JOIN a_terms a ON a.model_id = qm.model_id LEFT JOIN b_terms bt ON bt.model_id = qm.model_id
  GROUP BY r.example_id, qm.model_id),
h AS (SELECT model_id, example_id, y, score, y * score AS margin, y * score < 1 AS active,
             CASE WHEN y * score < 1 THEN 1 - y * score ELSE 0.0 END AS loss FROM sc)
"""

HINGE_LOSS = _SCALED_ROWS_AND_MODELS + "SELECT model_id, example_id, score, margin, active, loss FROM h"

OBJECTIVE = _SCALED_ROWS_AND_MODELS + """,
norm AS (SELECT qm.model_id, coalesce(sum(a.value * a.value), 0) AS norm2 FROM qm LEFT JOIN a_terms a USING (model_id) GROUP BY qm.model_id)
SELECT model_id, count(*)::BIGINT AS n, avg(active::INT) AS active_share, avg(loss) AS mean_loss,
       avg(loss) + 0.05 * any_value(norm2) AS objective
FROM h JOIN norm USING (model_id) GROUP BY model_id"""

GRADIENT_QUADRATIC = _SCALED_ROWS_AND_MODELS + """,
rx AS (SELECT r.example_id, r.x FROM rows r),
n AS (SELECT model_id, count(*) AS n FROM h GROUP BY model_id),
ij AS (SELECT i.i::INT AS i, j.j::INT AS j FROM range(5) i(i), range(5) j(j)),
g AS (SELECT h.model_id, ij.i, ij.j, sum(CASE WHEN h.active THEN -h.y * rx.x[ij.i + 1] * rx.x[ij.j + 1] ELSE 0 END) AS s
      FROM h JOIN rx USING (example_id) CROSS JOIN ij GROUP BY ALL)
SELECT g.model_id, 'A' AS term, g.i, g.j, g.s / n.n + 0.1 * coalesce(a.value, 0) AS value
FROM g JOIN n USING (model_id) LEFT JOIN a_terms a ON a.model_id = g.model_id AND a.i = g.i AND a.j = g.j
UNION ALL
SELECT h.model_id, 'b', NULL::INT, NULL::INT, sum(CASE WHEN active THEN -y ELSE 0 END) / count(*) FROM h GROUP BY h.model_id"""


def _pair_gradient(damped: bool) -> str:
    decay = "(0.1 + rho.rho)" if damped else "0.1"
    return f"""WITH {_TERMS},
pm AS (SELECT model_id FROM models WHERE layout = 'paired' AND num_features = 4),
rows AS (SELECT pair_id, CASE WHEN label = 1 THEN 1.0 ELSE -1.0 END AS y, "left" AS x1, "right" AS x2 FROM pair_examples
         WHERE (label = 1 OR label = -1 OR label = 0)
           AND len("left") = 4 AND list_bool_and(list_transform("left", lambda v: v IS NOT NULL AND isfinite(v)))
           AND len("right") = 4 AND list_bool_and(list_transform("right", lambda v: v IS NOT NULL AND isfinite(v)))),
sc AS (SELECT r.pair_id, pm.model_id, any_value(r.y) AS y,
              coalesce(sum(a.value * r.x1[a.i + 1] * r.x2[a.j + 1]), 0) + coalesce(any_value(bt.b), 0) AS score
       FROM rows r CROSS JOIN pm LEFT JOIN a_terms a ON a.model_id = pm.model_id LEFT JOIN b_terms bt ON bt.model_id = pm.model_id
       GROUP BY r.pair_id, pm.model_id),
h AS (SELECT sc.*, y * score < 1 AS active FROM sc),
rho AS (SELECT model_id, count(*) AS n, avg(active::INT) AS rho FROM h GROUP BY model_id),
ij AS (SELECT i.i::INT AS i, j.j::INT AS j FROM range(4) i(i), range(4) j(j)),
g AS (SELECT h.model_id, ij.i, ij.j, sum(CASE WHEN h.active THEN -h.y * r.x1[ij.i + 1] * r.x2[ij.j + 1] ELSE 0 END) AS s
      FROM h JOIN rows r USING (pair_id) CROSS JOIN ij GROUP BY ALL)
SELECT g.model_id, 'A' AS term, g.i, g.j, g.s / rho.n + {decay} * coalesce(a.value, 0) AS value
FROM g JOIN rho USING (model_id) LEFT JOIN a_terms a ON a.model_id = g.model_id AND a.i = g.i AND a.j = g.j
UNION ALL
SELECT h.model_id, 'b', NULL::INT, NULL::INT, sum(CASE WHEN active THEN -y ELSE 0 END) / count(*) FROM h GROUP BY h.model_id"""


GRADIENT_PAIRED = _pair_gradient(False)
GRADIENT_DAMPED = _pair_gradient(True)

SCORE_PAIRED = f"""WITH {_TERMS},
pm AS (SELECT model_id FROM models WHERE layout = 'paired' AND num_features = 4),
rows AS (SELECT pair_id, "left" AS x1, "right" AS x2 FROM pair_examples
         WHERE (label = 1 OR label = -1 OR label = 0)
           AND len("left") = 4 AND list_bool_and(list_transform("left", lambda v: v IS NOT NULL AND isfinite(v)))
           AND len("right") = 4 AND list_bool_and(list_transform("right", lambda v: v IS NOT NULL AND isfinite(v))))
SELECT pm.model_id, r.pair_id,
       coalesce(sum(a.value * r.x1[a.i + 1] * r.x2[a.j + 1]), 0) + coalesce(any_value(bt.b), 0) AS score
FROM rows r CROSS JOIN pm LEFT JOIN a_terms a ON a.model_id = pm.model_id LEFT JOIN b_terms bt ON bt.model_id = pm.model_id
GROUP BY pm.model_id, r.pair_id"""

MODEL_SAVE_LOAD = f"""WITH {_TERMS},
grid AS (SELECT m.model_id, i.i::INT AS i, j.j::INT AS j, m.layout, m.threshold
         FROM models m, LATERAL range(m.num_features) i(i), LATERAL range(m.num_features) j(j))
SELECT g.model_id, 'A' AS term, g.i, g.j, coalesce(a.value, 0.0) AS value, g.layout, g.threshold
FROM grid g LEFT JOIN a_terms a ON a.model_id = g.model_id AND a.i = g.i AND a.j = g.j
UNION ALL
SELECT m.model_id, 'b', NULL::INT, NULL::INT, coalesce(bt.b, 0.0), m.layout, m.threshold
FROM models m LEFT JOIN b_terms bt USING (model_id)"""

_REQUESTS = f"""WITH {_TERMS},
rq AS (
  SELECT request_id, count(DISTINCT (model_id, source, features, requested_at)) > 1 AS conflict,
         CASE WHEN count(DISTINCT model_id) = 1 THEN any_value(model_id) END AS model_id,
         any_value(features) AS features,
         CASE WHEN count(DISTINCT requested_at) = 1 THEN any_value(requested_at) END AS requested_at
  FROM score_requests GROUP BY request_id),
j AS (
  SELECT rq.*, m.model_id IS NOT NULL AS known, m.num_features AS d, coalesce(m.threshold, 0.0) AS t, m.retired_at,
         CASE WHEN len(rq.features) = m.num_features THEN 'quadratic'
              WHEN len(rq.features) = 2 * m.num_features THEN 'paired' END AS lay
  FROM rq LEFT JOIN models m USING (model_id)),
st AS (
  SELECT *, CASE WHEN conflict THEN 'conflict'
                 WHEN NOT known THEN 'unknown_model'
                 WHEN features IS NULL OR lay IS NULL
                      OR NOT list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v))) THEN 'bad_vector'
                 WHEN retired_at IS NOT NULL AND retired_at <= requested_at THEN 'retired'
                 ELSE 'ok' END AS status
  FROM j),
sc AS (
  SELECT st.request_id,
         coalesce(sum(a.value * st.features[a.i + 1] * st.features[CASE WHEN st.lay = 'quadratic' THEN a.j + 1 ELSE st.d + a.j + 1 END]), 0)
         + coalesce(any_value(bt.b), 0) AS score
  FROM st LEFT JOIN a_terms a ON a.model_id = st.model_id LEFT JOIN b_terms bt ON bt.model_id = st.model_id
  WHERE st.status IN ('ok', 'retired') GROUP BY st.request_id),
batch AS (
  SELECT st.request_id, st.model_id, CASE WHEN st.status IN ('ok', 'retired') THEN st.lay END AS layout, sc.score,
         CASE WHEN sc.score IS NULL THEN NULL WHEN sc.score >= st.t THEN 1.0 ELSE -1.0 END AS prediction,
         st.status, st.requested_at
  FROM st LEFT JOIN sc USING (request_id))
"""

SCORE_REQUESTS_BATCH = _REQUESTS + "SELECT * FROM batch"

SCORE_QUADRATIC = _REQUESTS + "SELECT request_id, model_id, score FROM batch WHERE layout = 'quadratic'"

TOP_SCORES_PER_MODEL = _REQUESTS + """
SELECT model_id, rank::INT AS rank, request_id, score FROM (
  SELECT model_id, request_id, score, row_number() OVER (PARTITION BY model_id ORDER BY score DESC, request_id ASC) AS rank
  FROM batch WHERE score IS NOT NULL) WHERE rank <= 100"""

REQUEST_STATUS_SUMMARY = _REQUESTS + """
SELECT model_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day, status, count(*)::BIGINT AS requests,
       (count(*) FILTER (WHERE prediction = 1.0))::BIGINT AS positives
FROM batch GROUP BY ALL"""

# ---------------------------------------------------------------- evaluation

PREDICTION_LOG_CLEAN = f"WITH {_CLEAN} SELECT prediction_id, model_id, source, score, label, scored_at, labeled_at FROM clean"

CLASSIFY_THRESHOLD = f"""WITH {_CLEAN},
thr AS (SELECT model_id, coalesce(threshold, 0.0) AS t FROM models)
SELECT c.prediction_id, c.model_id, coalesce(thr.t, 0.0) AS threshold,
       CASE WHEN c.score IS NULL OR NOT isfinite(c.score) THEN NULL
            WHEN c.score >= coalesce(thr.t, 0.0) THEN 1.0 ELSE -1.0 END AS prediction
FROM clean c LEFT JOIN thr USING (model_id)"""

CONFUSION_MATRIX = f"WITH {_CLASSIFIED} SELECT * FROM conf"
ACCURACY = f"WITH {_CLASSIFIED} SELECT model_id, n, correct, accuracy FROM metrics"
WEIGHTED_RECALL = f"WITH {_CLASSIFIED} SELECT model_id, weighted_recall FROM metrics"
WEIGHTED_PRECISION = f"WITH {_CLASSIFIED} SELECT model_id, weighted_precision FROM metrics"
WEIGHTED_F1 = f"WITH {_CLASSIFIED} SELECT model_id, weighted_f1 FROM metrics"
WEIGHTED_TPR = f"WITH {_CLASSIFIED} SELECT model_id, weighted_tpr FROM metrics"
WEIGHTED_FPR = f"WITH {_CLASSIFIED} SELECT model_id, weighted_fpr FROM metrics"
CLASSIFICATION_REPORT = f"""WITH {_CLASSIFIED}
SELECT m.model_id, coalesce(thr.t, 0.0) AS threshold, n, accuracy, weighted_precision, weighted_recall, weighted_f1,
       weighted_tpr, weighted_fpr
FROM metrics m LEFT JOIN thr USING (model_id)"""

_BY_MODEL = f"WITH {_CLEAN}, {_thresholds('model_id')}"

SCORE_THRESHOLDS = _BY_MODEL + " SELECT model_id, threshold, tp, fp, pos_at, neg_at FROM tt"
PRECISION_BY_THRESHOLD = _BY_MODEL + " SELECT model_id, threshold, tp / (tp + fp) AS precision FROM tt"
RECALL_BY_THRESHOLD = _BY_MODEL + " SELECT model_id, threshold, CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall FROM tt"
F1_BY_THRESHOLD = _BY_MODEL + " SELECT model_id, threshold, 2 * tp / (tp + fp + P) AS f1 FROM tt"
BEST_THRESHOLD = _BY_MODEL + """
SELECT model_id, threshold AS best_threshold, f1 AS best_f1 FROM (
  SELECT model_id, threshold, 2 * tp / (tp + fp + P) AS f1,
         row_number() OVER (PARTITION BY model_id ORDER BY 2 * tp / (tp + fp + P) DESC, threshold DESC) AS k FROM tt)
WHERE k = 1"""
PR_CURVE = _BY_MODEL + " SELECT model_id, point_index::INT AS point_index, threshold, recall, precision FROM pr"
ROC_CURVE = _BY_MODEL + " SELECT model_id, point_index::INT AS point_index, threshold, fpr, tpr FROM roc"
AREA_UNDER_PR = _BY_MODEL + " SELECT model_id, area_under_pr FROM pr_area"
AREA_UNDER_ROC = _BY_MODEL + " SELECT model_id, area_under_roc FROM roc_area"

METRICS_BY_MODEL = f"""WITH {_CLASSIFIED}, {_thresholds('model_id')},
best AS (SELECT model_id, threshold AS best_threshold, f1 AS best_f1 FROM (
  SELECT model_id, threshold, 2 * tp / (tp + fp + P) AS f1,
         row_number() OVER (PARTITION BY model_id ORDER BY 2 * tp / (tp + fp + P) DESC, threshold DESC) AS k FROM tt) WHERE k = 1)
SELECT model_id, counts.n, positives, negatives, area_under_roc, area_under_pr, best_threshold, best_f1, accuracy
FROM counts JOIN roc_area USING (model_id) JOIN pr_area USING (model_id) JOIN best USING (model_id)
JOIN metrics USING (model_id)"""

_EV_BY_SOURCE = _CLEAN.replace(
    "ev AS (SELECT *, label = 1 AS positive FROM clean",
    "ev AS (SELECT *, lower(trim(source)) AS source_key, label = 1 AS positive FROM clean",
)
METRICS_BY_SOURCE = f"""WITH {_EV_BY_SOURCE}, {_thresholds('model_id, source_key')}
SELECT model_id, source_key, n, positives, negatives, area_under_roc
FROM counts JOIN roc_area USING (model_id, source_key)"""

_EV_BY_DAY = _CLEAN.replace(
    "ev AS (SELECT *, label = 1 AS positive FROM clean",
    "ev AS (SELECT *, (scored_at AT TIME ZONE 'UTC')::DATE AS day, label = 1 AS positive FROM clean",
)
DAILY_AUC_BY_MODEL = f"""WITH {_EV_BY_DAY}, {_thresholds('model_id, day')}
SELECT model_id, day, n, positives, negatives, area_under_roc FROM counts JOIN roc_area USING (model_id, day)"""

SCORE_HISTOGRAM = f"""WITH {_CLEAN}
SELECT model_id, (scored_at AT TIME ZONE 'UTC')::DATE AS day, floor(score / 0.25)::BIGINT AS bin,
       count(*)::BIGINT AS rows, count(label)::BIGINT AS labelled
FROM clean WHERE isfinite(score) GROUP BY ALL"""

# query name -> reference SQL
BY_QUERY = {
    "examples_current": EXAMPLES_CURRENT,
    "validate_examples": VALIDATE_EXAMPLES,
    "quarantine_summary": QUARANTINE_SUMMARY,
    "label_balance_by_source": LABEL_BALANCE_BY_SOURCE,
    "feature_layout": FEATURE_LAYOUT,
    "infer_num_features": INFER_NUM_FEATURES,
    "train_test_split": TRAIN_TEST_SPLIT,
    "scaler_fit": SCALER_FIT,
    "scaler_transform": SCALER_TRANSFORM,
    "labeled_pairs": LABELED_PAIRS,
    "hinge_loss": HINGE_LOSS,
    "objective": OBJECTIVE,
    "gradient_quadratic": GRADIENT_QUADRATIC,
    "gradient_paired": GRADIENT_PAIRED,
    "gradient_damped": GRADIENT_DAMPED,
    "score_paired": SCORE_PAIRED,
    "model_save_load": MODEL_SAVE_LOAD,
    "score_requests_batch": SCORE_REQUESTS_BATCH,
    "score_quadratic": SCORE_QUADRATIC,
    "top_scores_per_model": TOP_SCORES_PER_MODEL,
    "request_status_summary": REQUEST_STATUS_SUMMARY,
    "prediction_log_clean": PREDICTION_LOG_CLEAN,
    "classify_threshold": CLASSIFY_THRESHOLD,
    "confusion_matrix": CONFUSION_MATRIX,
    "accuracy": ACCURACY,
    "weighted_recall": WEIGHTED_RECALL,
    "weighted_precision": WEIGHTED_PRECISION,
    "weighted_f1": WEIGHTED_F1,
    "weighted_tpr": WEIGHTED_TPR,
    "weighted_fpr": WEIGHTED_FPR,
    "classification_report": CLASSIFICATION_REPORT,
    "score_thresholds": SCORE_THRESHOLDS,
    "precision_by_threshold": PRECISION_BY_THRESHOLD,
    "recall_by_threshold": RECALL_BY_THRESHOLD,
    "f1_by_threshold": F1_BY_THRESHOLD,
    "best_threshold": BEST_THRESHOLD,
    "pr_curve": PR_CURVE,
    "roc_curve": ROC_CURVE,
    "area_under_pr": AREA_UNDER_PR,
    "area_under_roc": AREA_UNDER_ROC,
    "metrics_by_model": METRICS_BY_MODEL,
    "metrics_by_source": METRICS_BY_SOURCE,
    "daily_auc_by_model": DAILY_AUC_BY_MODEL,
    "score_histogram": SCORE_HISTOGRAM,
}
