"""Keys that name messages and articles across tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_key(chat, message_id) -> Column:
    """``chat_id``; null when the id is null (``concat`` keeps nulls, unlike ``concat_ws``)."""
    return F.concat(_col(chat), F.lit("_"), _col(message_id).cast("string"))


def article_key(title, country, lang) -> Column:
    """``{title}_{country}_{lang}.txt`` with every ``/`` of the title replaced by a space."""
    return F.concat(F.translate(_col(title), "/", " "), F.lit("_"), _col(country), F.lit("_"), _col(lang), F.lit(".txt"))
