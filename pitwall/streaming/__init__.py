"""Structured Streaming jobs over the live feed: cleaned laps, a live leaderboard,
weather windows, and decoding of responses as the fetcher lands them."""
