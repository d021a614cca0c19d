"""DuckDB reference queries for the rule-based risk jobs."""

from punctual.plans.features_sql import VISIT_STATES
from punctual.plans.shared_sql import RUSH_HOUR
from punctual.plans.weather_sql import ENRICH_WEATHER_CITYWIDE

RISK_SCORED_VISITS = f"""
    SELECT *,
           least(80, 10 + if({RUSH_HOUR}, 10, 0) + if(precip > 0, 10, 0) + if(wind_speed > 20, 5, 0) + 3 * state_tenths)
               AS hundredths,
           hundredths / 100 AS risk,
           ['Low', 'Medium', 'High', 'Very High'][least(hundredths // 20, 3) + 1] AS band
    FROM ({ENRICH_WEATHER_CITYWIDE}) JOIN (SELECT visit_id, state_tenths FROM ({VISIT_STATES})) USING (visit_id)
"""

_LABELLED = f"SELECT * FROM ({RISK_SCORED_VISITS}) WHERE delayed IS NOT NULL"

RULE_DELAY_RISK = f"""
    SELECT visit_id, stop_id, hour, delayed, state_tenths / 10 AS upstream_factor, risk, band
    FROM ({RISK_SCORED_VISITS})
"""

CLASSIFICATION_REPORT = f"""
    WITH guesses AS MATERIALIZED (SELECT delayed, (hundredths > 50)::INTEGER AS guess FROM ({_LABELLED})),
    classes AS (
        SELECT class::VARCHAR AS label,
               (SELECT count(*) FROM guesses WHERE delayed = class) AS support,
               (SELECT count(*) FROM guesses WHERE guess = class) AS predicted,
               (SELECT count(*) FROM guesses WHERE delayed = class AND guess = class) AS correct
        FROM (VALUES (0), (1)) AS labels(class)
    ),
    scores AS (
        SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS precision,
               coalesce(correct / nullif(support, 0), 0) AS recall,
               coalesce(2 * correct / nullif(predicted + support, 0), 0) AS f1
        FROM classes
    )
    SELECT *, (SELECT coalesce(avg((delayed = guess)::INTEGER), 0) FROM guesses) AS accuracy FROM (
        FROM scores
        UNION ALL
        SELECT 'macro avg', sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
               avg(precision), avg(recall), avg(f1)
        FROM scores
        UNION ALL
        SELECT 'weighted avg', sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
               sum(precision * support) / greatest(sum(support), 1), sum(recall * support) / greatest(sum(support), 1),
               sum(f1 * support) / greatest(sum(support), 1)
        FROM scores)
"""

# Compute AUC with the Mann-Whitney rank-sum formula, assigning tied scores their average rank.
ROC_AUC_BY_ROUTE = f"""
    WITH scoped AS (
        SELECT unnest(['all', 'route:' || route_id]) AS scope, delayed, risk
        FROM ({_LABELLED}) LEFT JOIN trips USING (trip_id)
    ),
    ranked AS (
        SELECT scope, delayed,
               rank() OVER (PARTITION BY scope ORDER BY risk)
               + (count(*) OVER (PARTITION BY scope, risk) - 1) / 2 AS place
        FROM scoped WHERE scope IS NOT NULL
        UNION ALL SELECT 'all', NULL, NULL
    )
    SELECT scope, count(*) FILTER (delayed = 1) AS positives, count(*) FILTER (delayed = 0) AS negatives,
           (sum(place) FILTER (delayed = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY scope
"""

THRESHOLD_SWEEP = f"""
    SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_percent) = 1 AS is_best FROM (
        SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (
            SELECT DISTINCT hundredths AS threshold_percent,
                   sum(delayed) OVER flagged::BIGINT AS tp, sum(1 - delayed) OVER flagged::BIGINT AS fp,
                   (sum(delayed) OVER () - tp)::BIGINT AS fn, (sum(1 - delayed) OVER () - fp)::BIGINT AS tn
            FROM ({_LABELLED}) WINDOW flagged AS (ORDER BY hundredths DESC)))
"""

RISK_BAND_CALIBRATION = f"""
    SELECT month_start, band, count(*) AS visits,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS visit_share,
           avg(risk) AS mean_risk, avg(delayed) AS delay_rate, avg((risk - delayed) ^ 2) AS brier
    FROM (SELECT *, date_trunc('month', service_date)::DATE AS month_start FROM ({_LABELLED}))
    GROUP BY month_start, band
"""
