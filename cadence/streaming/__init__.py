"""Structured Streaming jobs: sessions as they close and a restartable leaderboard."""
