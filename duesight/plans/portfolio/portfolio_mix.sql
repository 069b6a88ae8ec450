-- Accounts per risk segment and per loan type.
SELECT dimension, segment, count(*) AS account_count,
    round_even(10000 * count(*) / sum(count(*)) OVER (PARTITION BY dimension), 0) / 100 AS share_pct
FROM (
    SELECT unnest(['risk_segment', 'loan_type']) AS dimension, unnest([risk_segment, loan_type]) AS segment
    FROM accounts
)
WHERE segment IS NOT NULL GROUP BY dimension, segment
