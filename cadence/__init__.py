"""Listening-session analytics on Spark.

Turns logs of song plays into per-user listening sessions (runs of plays separated
by at most an inactivity gap) and ranks the sessions that hold the most plays, in
batch over history or continuously with Structured Streaming.
"""

from cadence.settings import LogFormat, SessionSettings

__version__ = "0.1.0"
__all__ = ["LogFormat", "SessionSettings", "__version__"]
