-- Borrowers joined by chains of shared phones or emails. A label spreads for as long as it lowers another.
WITH RECURSIVE held(holder, first_holder) AS (
    SELECT borrower_id, min(borrower_id) OVER (PARTITION BY phone) FROM borrowers WHERE phone <> ''
    UNION SELECT borrower_id, min(borrower_id) OVER (PARTITION BY email) FROM borrowers WHERE email <> ''
), links(one, other) AS (
    SELECT holder, first_holder FROM held UNION SELECT first_holder, holder FROM held
), labels(borrower_id, cluster_id) USING KEY (borrower_id) AS (
    SELECT DISTINCT borrower_id, borrower_id FROM borrowers WHERE borrower_id IS NOT NULL
    UNION ALL
    SELECT other, min(sender.cluster_id)
    FROM labels sender JOIN links ON one = sender.borrower_id
    JOIN recurring.labels receiver ON receiver.borrower_id = other
    WHERE sender.cluster_id < receiver.cluster_id GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
