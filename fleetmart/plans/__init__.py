"""Jobs that build, refresh, merge into and audit stored tables."""
