"""Targeting pilot analysis: population, covariate balance, treatment effects and account targeting."""
