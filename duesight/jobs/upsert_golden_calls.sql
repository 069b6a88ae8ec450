-- Merged deliveries equal a full rebuild.
-- uses: golden_calls
SELECT * FROM golden_calls
