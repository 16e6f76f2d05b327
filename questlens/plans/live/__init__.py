"""Run the live views against the captured topics and the event history."""
