"""DuckDB SQL for the model jobs whose results do not require a trained model."""

from closecall.plans.features_sql import MODEL_FEATURES

BASELINE_ERROR_METRICS = f"""
WITH holdout AS (
    SELECT symbol, close_price, moving_avg, lag_close
    FROM ({MODEL_FEATURES})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            > count(*) OVER (PARTITION BY symbol) * 4 // 5)
SELECT symbol, baseline, count(*) AS n_holdout, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       if(count(DISTINCT close_price) > 1,
          round(1 - sum(miss * miss) / (count(*) * var_pop(close_price)), 9), NULL) AS r2
FROM (SELECT *, round(prediction - close_price, 6) AS miss
      FROM (UNPIVOT holdout ON moving_avg, lag_close INTO NAME baseline VALUE prediction))
GROUP BY symbol, baseline"""
