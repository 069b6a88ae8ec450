"""Account eligibility for collection, and recovery trends adjusted for eligibility."""
