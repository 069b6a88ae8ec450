-- The timeline with each touch's cost in rupees.
-- uses: interaction_timeline
SELECT *, CASE channel WHEN 'CALL' THEN 6.00 WHEN 'SMS' THEN 0.20 WHEN 'WHATSAPP' THEN 0.60
    WHEN 'FIELD_VISIT' THEN 250.00 ELSE 0 END AS price
FROM interaction_timeline
