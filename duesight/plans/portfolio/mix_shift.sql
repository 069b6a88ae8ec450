-- Mix and rate effects on mean recovery per eligible account.
-- uses: eligible_portfolio
WITH segments AS (
    SELECT dimension, month, segment, count(*) / sum(count(*)) OVER (PARTITION BY dimension, month) AS share,
        (sum(recovery) * 100) / (count(*) * 100) AS mean
    FROM (
        SELECT month, recovery, unnest(['risk_segment', 'loan_type']) AS dimension,
            unnest([risk_segment, loan_type]) AS segment
        FROM eligible_portfolio
    ) GROUP BY dimension, month, segment
), overall AS (
    SELECT month, (sum(recovery) * 100) / (count(*) * 100) AS mean FROM eligible_portfolio GROUP BY month
), changes AS (
    SELECT now.month, now.mean - was.mean AS total_change
    FROM overall now JOIN overall was ON was.month + INTERVAL 1 MONTH = now.month
), paired AS (
    SELECT coalesce(now.dimension, was.dimension) AS dimension,
        coalesce(now.month, was.month + INTERVAL 1 MONTH)::DATE AS month,
        coalesce(now.share, 0) AS w, coalesce(was.share, 0) AS w0,
        coalesce(now.mean, 0) AS r, coalesce(was.mean, 0) AS r0
    FROM segments now FULL JOIN segments was
        ON was.dimension = now.dimension AND was.month + INTERVAL 1 MONTH = now.month
        AND was.segment IS NOT DISTINCT FROM now.segment
)
SELECT dimension, month, total_change, sum((w - w0) * r0) AS mix_effect, sum(w * (r - r0)) AS rate_effect,
    sum(abs(w - w0)) / 2 AS mix_distance,
    coalesce(bool_and((r - r0) * total_change < 0) FILTER (w > 0 AND w0 > 0), false) AS simpson_flag
FROM paired JOIN changes USING (month) GROUP BY dimension, month, total_change
