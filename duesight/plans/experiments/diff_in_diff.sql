-- The change in treated monthly recovery minus the change in control.
-- uses: pilot_population, valid_recoveries
WITH panel AS (
    SELECT p.account_id, arm = 'TREATMENT' AS treated, number, coalesce(sum(amount), 0)::DOUBLE AS paid
    FROM (SELECT *, unnest(generate_series(1, 8)) AS number FROM pilot_population) p
    LEFT JOIN valid_recoveries r ON r.account_id = p.account_id AND r.month = make_date(2026, number, 1)
    GROUP BY ALL
), people AS (
    SELECT treated, avg(paid) FILTER (number <= 4) AS pre, avg(paid) FILTER (number > 4) AS post
    FROM panel GROUP BY account_id, treated
), gaps AS (
    SELECT number, avg(paid) FILTER (treated) - avg(paid) FILTER (NOT treated) AS gap
    FROM panel WHERE number <= 4 GROUP BY number
)
SELECT count(*) FILTER (treated) AS treated_accounts, count(*) FILTER (NOT treated) AS control_accounts,
    avg(pre) FILTER (treated) AS treated_pre, avg(post) FILTER (treated) AS treated_post,
    avg(pre) FILTER (NOT treated) AS control_pre, avg(post) FILTER (NOT treated) AS control_post,
    (treated_post - treated_pre) - (control_post - control_pre) AS effect,
    sqrt(var_samp(post - pre) FILTER (treated) / treated_accounts
        + var_samp(post - pre) FILTER (NOT treated) / control_accounts) AS standard_error,
    (SELECT regr_slope(gap, number) FROM gaps) AS pretrend_slope
FROM people
