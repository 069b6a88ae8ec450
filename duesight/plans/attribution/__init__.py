"""Attribution of payments to preceding collection activity. Attribution is descriptive, not causal."""
