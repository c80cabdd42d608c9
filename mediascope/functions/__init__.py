"""``Column -> Column`` helpers: text cleaning, dates, keys and scores."""

from mediascope.functions import dates, keys, scores, text

__all__ = ["dates", "keys", "scores", "text"]
