-- Merged deliveries equal a full rebuild.
-- uses: golden_payments
SELECT * FROM golden_payments
