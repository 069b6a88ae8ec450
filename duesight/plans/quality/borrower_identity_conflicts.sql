-- Borrower ids with several values of an attribute.
SELECT borrower_id, count(*) AS raw_rows, count(DISTINCT name) AS names, count(DISTINCT phone) AS phones,
    count(DISTINCT email) AS emails, count(DISTINCT city) AS cities, count(DISTINCT state) AS states
FROM borrowers WHERE borrower_id IS NOT NULL
GROUP BY borrower_id HAVING greatest(names, phones, emails, cities, states) > 1
