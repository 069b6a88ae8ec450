"""The metrics layer: a single definition of each metric, plus monitoring alerts."""
