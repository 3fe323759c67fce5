"""Default job parameters.

No job reads the wall clock: the current time is always an argument, so runs are reproducible.
"""

from datetime import datetime

# Base URL for resolving relative links on landed pages.
SITE_URL = "https://www.shop.example"

# Reference time that work queues use to decide whether a product's details are stale.
AS_OF = datetime(2026, 3, 31, 18)

# Default timestamp for list rows that arrive without one.
LOADED_AT = datetime(2026, 4, 22)

# Inclusive rank threshold for the top of a list.
TOP_RANK = 10

# Number of micro-batches used to replay a stored table through a streaming job.
REPLAY_BATCHES = 3
