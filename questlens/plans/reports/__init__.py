"""The three standard reports: top players, platform activity and dead letters."""
