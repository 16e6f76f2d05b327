"""Run the streaming jobs and their loaders individually, together or across restarts."""
