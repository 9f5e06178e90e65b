"""Held-out evaluation of the rule-based scorecard on the test loans of the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.plans import sql_parts as _sql
from riskloom.plans.master import scorecard_frame
from riskloom.plans.modeling import split_master


def scorecard_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test loans with their scorecard probability (loans without a probability left out)."""
    test = split_master(spark, data_dir).where(F.col("split") == "test").select("loan_id", "is_default")
    probs = scorecard_frame(spark, data_dir).select("loan_id", "probability")
    return test.join(probs, "loan_id", "inner").where(F.col("probability").isNotNull())


def scorecard_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, negatives and exact ROC AUC of the scorecard on the test loans."""
    return ev.roc_auc(scorecard_test_scores(spark, data_dir))


def scorecard_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's ROC curve on the test loans: (0, 0), then one point per distinct score."""
    return ev.roc_curve(scorecard_test_scores(spark, data_dir))


def scorecard_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts at probability 0.5 on the test loans, all four cells."""
    return ev.confusion_matrix(scorecard_test_scores(spark, data_dir))


def scorecard_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    return ev.classification_report(ev.confusion_matrix(scorecard_test_scores(spark, data_dir)))


# Expected results as DuckDB SQL over the raw tables registered as views; the tests compare each job with its statement.

SPLIT_CTES = f"""{_sql.MASTER_CTES},
tot AS (SELECT count(*) AS n, (count(*) + 3) // 4 AS nt FROM master),
cls AS (SELECT is_default, count(*) AS nc FROM master GROUP BY is_default),
alloc AS (SELECT c.is_default, c.nc, (t.nt * c.nc) // t.n AS base, (t.nt * c.nc) % t.n AS rem, t.nt FROM cls c, tot t),
quota AS (SELECT is_default, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, nc DESC, CAST(is_default AS VARCHAR))
                 <= nt - sum(base) OVER () THEN 1 ELSE 0 END AS q FROM alloc),
split AS (SELECT m.loan_id, m.is_default,
                 CASE WHEN row_number() OVER (PARTITION BY m.is_default ORDER BY md5('42:' || m.loan_id), m.loan_id) <= q.q
                      THEN 'test' ELSE 'train' END AS split
          FROM master m JOIN quota q ON m.is_default = q.is_default)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTES}\nSELECT * FROM split"

_TEST = f"""WITH {SPLIT_CTES},
{_sql.LOANS_WITH_BORROWERS},
sc AS ({_sql.scorecard_select('lb')}),
t AS (SELECT s.loan_id, s.is_default, sc.probability FROM split s JOIN sc ON s.loan_id = sc.loan_id
      WHERE s.split = 'test' AND sc.probability IS NOT NULL),
c AS (SELECT probability, count(*) FILTER (WHERE is_default = 1) AS pos, count(*) FILTER (WHERE is_default = 0) AS neg
      FROM t GROUP BY probability)"""

SCORECARD_ROC_AUC_SQL = _TEST + """,
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY probability ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5e0 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc FROM r"""

SCORECARD_ROC_CURVE_SQL = _TEST + """,
tt AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
r AS (SELECT probability, sum(pos) OVER (ORDER BY probability DESC) AS cp, sum(neg) OVER (ORDER BY probability DESC) AS cn FROM c)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0e0 AS fpr, 0e0 AS tpr
UNION ALL
SELECT probability, CASE WHEN n > 0 THEN cn / n END, CASE WHEN p > 0 THEN cp / p END FROM r, tt"""

SCORECARD_CONFUSION_MATRIX_SQL = _TEST + """,
g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(t.loan_id) AS BIGINT) AS loans
FROM g LEFT JOIN t ON t.is_default = g.actual AND (CASE WHEN t.probability > 0.5 THEN 1 ELSE 0 END) = g.predicted
GROUP BY g.actual, g.predicted"""

SCORECARD_CLASSIFICATION_REPORT_SQL = _TEST + """,
m AS (SELECT CAST(count(*) FILTER (WHERE is_default = 0 AND probability <= 0.5) AS DOUBLE) AS c00,
             CAST(count(*) FILTER (WHERE is_default = 0 AND probability > 0.5) AS DOUBLE) AS c01,
             CAST(count(*) FILTER (WHERE is_default = 1 AND probability <= 0.5) AS DOUBLE) AS c10,
             CAST(count(*) FILTER (WHERE is_default = 1 AND probability > 0.5) AS DOUBLE) AS c11 FROM t),
k AS (SELECT *, CASE WHEN c00 + c10 > 0 THEN c00 / (c00 + c10) ELSE 0e0 END AS p0,
             CASE WHEN c00 + c01 > 0 THEN c00 / (c00 + c01) ELSE 0e0 END AS r0,
             CASE WHEN c11 + c01 > 0 THEN c11 / (c11 + c01) ELSE 0e0 END AS p1,
             CASE WHEN c11 + c10 > 0 THEN c11 / (c11 + c10) ELSE 0e0 END AS r1,
             c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n FROM m),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2e0 * p0 * r0 / (p0 + r0) ELSE 0e0 END AS f0,
             CASE WHEN p1 + r1 > 0 THEN 2e0 * p1 * r1 / (p1 + r1) ELSE 0e0 END AS f1 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (c00 + c11) / n ELSE 0e0 END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2e0, (r0 + r1) / 2e0, (f0 + f1) / 2e0, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0e0 END,
                 CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0e0 END,
                 CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0e0 END, CAST(n AS BIGINT) FROM f"""
