"""Graph analysis, pattern mining and statistical models of player behaviour."""
