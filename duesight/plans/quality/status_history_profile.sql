-- How many accounts have several history rows or statuses.
SELECT (SELECT count(*) FROM account_status_history) AS history_rows, count(*) AS accounts_represented,
    count(*) FILTER (events > 1) AS accounts_with_several_events,
    count(*) FILTER (statuses > 1) AS accounts_with_several_statuses
FROM (
    SELECT count(*) AS events, count(DISTINCT status) AS statuses
    FROM account_status_history WHERE account_id IS NOT NULL GROUP BY account_id
)
