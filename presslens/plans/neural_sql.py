"""DuckDB reference queries for the plans in ``neural``."""

from presslens.plans.common_sql import (
    ACCURACY,
    F1,
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    OUTCOME_COUNTS,
    ratio,
    statement,
)

LOGIT_PREDICTIONS_SQL = statement(
    LABELLED_ARTICLES,
    LABELLED_CLAIMS,
    """SELECT DISTINCT output_id, model_name, if(o.row_no IS NULL, 'claims', 'articles') AS dataset,
              if(o.row_no IS NULL, c.isfake, a.isfake) AS isfake,
              if(len(logits) = 1, logits[1]::DOUBLE, logits[2]::DOUBLE - logits[1]::DOUBLE) AS score,
              (score > 0)::INT AS prediction
       FROM classifier_outputs o
       LEFT JOIN labelled_articles a ON a.row_no = o.row_no
       LEFT JOIN labelled_claims c ON c.claim_no = o.claim_no
       WHERE len(logits) IN (1, 2) AND len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
         AND if(o.row_no IS NULL, c.isfake, a.isfake) IS NOT NULL""",
)

CLASS_REPORT_SQL = statement(
    f"""classes AS (
        SELECT model_name, dataset, ['real', 'fake'][class + 1] AS scope,
               count(*) FILTER (isfake = class AND prediction = class) AS correct,
               count(*) FILTER (isfake = class) AS support,
               {ratio("correct", "count(*) FILTER (prediction = class)")} AS p,
               {ratio("correct", "support")} AS r,
               {ratio("2 * p * r", "p + r")} AS f,
               avg((isfake = prediction)::INT) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({LOGIT_PREDICTIONS_SQL}))
        GROUP BY model_name, dataset, class)""",
    """SELECT model_name, dataset, scope, p AS precision_rate, r AS recall_rate, f AS f1, support, accuracy
       FROM classes
       UNION ALL
       SELECT model_name, dataset, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, min(accuracy)
       FROM classes GROUP BY ALL
       UNION ALL
       SELECT model_name, dataset, 'weighted', sum(p * support) / sum(support),
              sum(r * support) / sum(support), sum(f * support) / sum(support),
              sum(support)::BIGINT, min(accuracy)
       FROM classes GROUP BY ALL""",
)

CONFUSION_COUNTS_SQL = f"""
    SELECT model_name, dataset, ['Real', 'Fake'][class + 1] AS actual,
           count(*) FILTER (isfake = class AND prediction = 0) AS predicted_real,
           count(*) FILTER (isfake = class AND prediction = 1) AS predicted_fake
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({LOGIT_PREDICTIONS_SQL})) GROUP BY ALL"""

BATCH_METRICS_SQL = statement(
    f"""numbered AS (
        SELECT *, if(isfake = 1, -score, score) AS error,
               (row_number() OVER (PARTITION BY model_name, dataset ORDER BY output_id) - 1) // 100
                   AS batch_no
        FROM ({LOGIT_PREDICTIONS_SQL}))""",
    f"""batches AS (
        SELECT model_name, dataset, batch_no, {OUTCOME_COUNTS},
               avg(if(error > 40, error, ln(1 + exp(error)))) AS loss
        FROM numbered GROUP BY ALL)""",
    f"""SELECT model_name, dataset, batch_no, n, loss, {ACCURACY} AS accuracy, {F1} AS f1,
               avg(loss) OVER run AS mean_loss, avg(accuracy) OVER run AS mean_accuracy,
               avg(f1) OVER run AS mean_f1
        FROM batches WINDOW run AS (PARTITION BY model_name, dataset)""",
)

TRAINING_LOSS_CURVE_SQL = """
    SELECT run_id, step,
           count(loss) FILTER (isfinite(loss)) OVER so_far AS n_losses,
           avg(loss) FILTER (isfinite(loss)) OVER so_far AS mean_loss,
           max(val_f1) FILTER (isfinite(val_f1)) OVER so_far AS best_val_f1
    FROM (SELECT DISTINCT run_id, step, loss, val_f1 FROM training_log)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY step)"""
