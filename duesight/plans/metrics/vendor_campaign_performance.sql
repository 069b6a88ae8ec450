-- Calls and call-attributed recovery per vendor and campaign, with subtotals.
-- uses: distinct_calls, latest_touch_attribution
WITH called AS (
    SELECT grouping(vendor_id, campaign_id) AS omitted, vendor_id, campaign_id, count(*) AS call_count,
        count(*) FILTER (call_status = 'ANSWERED') AS answered_calls, count(DISTINCT account_id) AS accounts_called
    FROM distinct_calls GROUP BY CUBE (vendor_id, campaign_id) HAVING count(*) > 0
), paid AS (
    SELECT grouping(vendor_id, campaign_id) AS omitted, vendor_id, campaign_id, count(*) AS payments,
        sum(amount) AS amount
    FROM latest_touch_attribution WHERE channel = 'CALL' GROUP BY CUBE (vendor_id, campaign_id)
)
SELECT ['VENDOR_CAMPAIGN', 'VENDOR', 'CAMPAIGN', 'ALL'][c.omitted + 1] AS level, c.vendor_id, c.campaign_id, call_count,
    answered_calls, answered_calls / call_count AS contact_rate, accounts_called,
    coalesce(p.payments, 0) AS attributed_payments, coalesce(p.amount, 0) AS associated_recovery
FROM called c LEFT JOIN paid p ON p.omitted = c.omitted AND p.vendor_id IS NOT DISTINCT FROM c.vendor_id
    AND p.campaign_id IS NOT DISTINCT FROM c.campaign_id
