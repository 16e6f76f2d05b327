"""Registry of the live views and all tables written by streaming jobs, keyed by name."""

from questlens.streaming import (
    archive,
    corrections,
    deduplication,
    leaderboard,
    lookback,
    players,
    windows,
)
from questlens.streaming.routes import ROUTES

LIVE_VIEWS = {
    view.name: view
    for view in (
        archive.EVENT_HISTORY,
        corrections.CORRECTED_METRICS,
        windows.ESTIMATED_METRICS,
        windows.SLIDING_REVENUE,
        windows.REJECT_RATES,
        deduplication.DISTINCT_EVENTS,
        players.PLAY_SESSIONS,
        players.PLAYER_PROFILES,
        lookback.LEVEL_ATTEMPTS,
        lookback.PURCHASE_BURSTS,
        leaderboard.DAILY_SPENDING,
    )
}

STREAMED_TABLES = {
    stream.table.name: stream.table for stream in (*ROUTES, *LIVE_VIEWS.values())
}
STREAMED_TABLES |= {
    spec.name: spec
    for spec in (leaderboard.DAILY_LEADERBOARD, corrections.MINUTE_MEMBERS)
}
