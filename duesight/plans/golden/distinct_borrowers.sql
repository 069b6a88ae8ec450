-- The first of each group of equal borrower rows.
SELECT * FROM borrowers
QUALIFY row_number() OVER (
    PARTITION BY borrower_id, name, phone, email, city, created_at, updated_at, state ORDER BY load_seq) = 1
