"""Account, borrower and agent features, computed from events strictly before an as-of time."""
