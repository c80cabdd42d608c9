"""Text cleaning as ``Column -> Column`` expressions.

Everything here compiles to JVM regular expressions and higher-order array
functions, so cleaning runs inside Spark's generated code with no Python
worker. The character classes are written to agree with Python's ``str``
semantics on Unicode text:

- ``WS`` is Python's whitespace set: Java's Unicode ``\\s`` plus U+001C-001F.
- A word character is a Unicode letter, digit or underscore; Java's ``\\w`` is
  ASCII-only and would erase Cyrillic.
"""

from __future__ import annotations

import json
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mediascope.functions import emoji as EM

# Python's whitespace class, one or more characters.
WS = r"(?U)[\s\x1c-\x1f]+"
WS_CHAR = r"\s\x1c-\x1f"
WORD_CHAR = r"\p{L}\p{N}_"
URL = rf"(?U)https?://[^{WS_CHAR}]+"
# Emoji deleted before entity tagging: emoticons, pictographs, transport and map symbols, regional indicators.
SMILEY_RANGES = r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}]"
# Lines of article text starting with these are footers or share prompts.
FOOTER_PREFIXES = ["Copyright", "Follow", "©"]
# Lines containing any of these, in any case, are subscription or contact boilerplate.
BLOCKED_WORDS = ["Abo", "subscribe", "Abonnement", "Abonnieren", "Mail", "Kundenbefragung"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def regex_quote(term: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_urls(c, replacement: str = " ") -> Column:
    """Replace every ``http://`` or ``https://`` link run with ``replacement``."""
    return F.regexp_replace(_col(c), URL, replacement)


def delete_http_runs(c) -> Column:
    """Delete ``http`` followed by non-space characters, as the word counts do."""
    return F.regexp_replace(_col(c), rf"(?U)http[^{WS_CHAR}]+", "")


def normalize_space(c, trim: bool = False) -> Column:
    """Collapse every run of white space to one space; optionally trim the ends too."""
    out = F.regexp_replace(_col(c), WS, " ")
    if trim:
        out = F.regexp_replace(out, r"^ | $", "")
    return out


def rstrip(c) -> Column:
    """Remove trailing white space, as Python's ``str.rstrip()``."""
    return F.regexp_replace(_col(c), rf"(?U)[{WS_CHAR}]+$", "")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip()``."""
    return F.regexp_replace(_col(c), rf"(?U)^[{WS_CHAR}]+|[{WS_CHAR}]+$", "")


def ws_tokens(c) -> Column:
    """Whitespace tokens without empty strings, as Python's ``str.split()``."""
    return F.filter(F.split(_col(c), WS), lambda t: t != "")


def has_long_word(c, n: int = 5) -> Column:
    """True when some space-separated token is longer than ``n`` characters."""
    return F.exists(F.split(_col(c), " "), lambda t: F.char_length(t) > n)


def word_count(c) -> Column:
    return F.size(ws_tokens(c))


def strip_tweet_markup(c, legacy: bool = False) -> Column:
    """Delete retweet markers and turn ``@`` and ``#`` into spaces.

    By default ``RT`` is deleted only as a whole word. ``legacy=True`` deletes
    every ``RT``, also inside words, which mangles words like ``SUPPORT``.
    """
    if legacy:
        no_rt = F.replace(_col(c), F.lit("RT"), F.lit(""))
    else:
        no_rt = F.regexp_replace(_col(c), rf"(?<![{WORD_CHAR}])RT(?![{WORD_CHAR}])", "")
    return F.translate(no_rt, "@#", "  ")


@lru_cache(maxsize=1)
def emoji_names_json() -> str:
    """Emoji to short name as one JSON object."""
    return json.dumps(EM.names() | EM.flag_names(SparkSession.getActiveSession()), ensure_ascii=False)


def emoji_to_words(c) -> Column:
    """Replace emoji by their short names, delete non-word symbols, collapse and trim.

    A skin tone follows the name. Longer emoji are replaced first, as they can contain shorter ones.
    """
    names = F.from_json(F.lit(emoji_names_json()), "map<string,string>")
    text = _col(c)
    every = lambda text, pattern: F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    found = F.array_sort(F.array_distinct(every(text, EM.SEQUENCE)), lambda a, b: F.length(b) - F.length(a))
    tone = r"[\x{1F3FB}-\x{1F3FF}]"

    def name(emoji: Column) -> Column:
        plain = F.regexp_replace(emoji, rf"\x{{FE0F}}|{tone}", "")
        parts = F.transform(every(plain, EM.PART), lambda x: F.element_at(names, x))
        tones = F.transform(F.array_distinct(every(emoji, tone)), lambda x: F.element_at(names, x))
        return F.array_join(F.concat(F.array(F.coalesce(F.element_at(names, plain), F.array_join(parts, "_"))), tones), "_")

    named = F.aggregate(found, text, lambda acc, e: F.replace(acc, e, name(e)))
    words_only = F.regexp_replace(named, rf"(?U)[^{WORD_CHAR}{WS_CHAR}]", "")
    return normalize_space(words_only, trim=True)


def strip_emoji(c) -> Column:
    """Delete emoticons, pictographs, transport symbols and regional indicators only."""
    return F.regexp_replace(_col(c), SMILEY_RANGES, "")


def strip_punctuation(c) -> Column:
    """Delete ASCII punctuation ``!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~``."""
    return F.regexp_replace(_col(c), r"\p{Punct}", "")


def mask_handles(c) -> Column:
    """Split on single spaces; ``@name`` becomes ``@user`` and ``http...`` becomes ``http``."""
    tokens = F.split(_col(c), " ")
    masked = F.transform(
        tokens,
        lambda t: F.when(t.startswith("@") & (F.char_length(t) > 1), F.lit("@user"))
        .when(t.startswith("http"), F.lit("http"))
        .otherwise(t),
    )
    return F.array_join(masked, " ")


def clean_headline(c) -> Column:
    """Right-strip, keep what precedes the first ``' - '``, delete every ``' ...'``."""
    head = F.substring_index(rstrip(c), " - ", 1)
    return F.replace(head, F.lit(" ..."), F.lit(""))


def remove_terms(c, terms: list[str]) -> Column:
    """Delete each term in order, case-sensitively, halving double spaces after a hit."""
    return F.aggregate(
        _lit_array(terms),
        _col(c),
        lambda acc, t: F.when(
            F.contains(acc, t), F.replace(F.replace(acc, t, F.lit("")), F.lit("  "), F.lit(" "))
        ).otherwise(acc),
    )


def remove_stopwords(c, stoplist: list[str]) -> Column:
    """Drop whitespace tokens equal to a stoplist word (case-sensitive); keep order and repeats.

    The membership test compiles to a hash-set lookup (``InSet``), so a long
    stoplist costs one probe per token.
    """
    words = sorted(set(stoplist))
    if not words:
        return F.array_join(ws_tokens(c), " ")
    return F.array_join(F.filter(ws_tokens(c), lambda t: ~t.isin(words)), " ")


def mentions_any(c, terms: list[str], ignore_case: bool = True) -> Column:
    """True when any term is a substring of the text."""
    pattern = "|".join(regex_quote(t.lower() if ignore_case else t) for t in terms)
    text = F.lower(_col(c)) if ignore_case else _col(c)
    return text.rlike(pattern)


def _article_line_kept(line: Column, min_words: int, blocked: list[str], prefixes: list[str]) -> Column:
    blocked_re = "|".join(regex_quote(w.lower()) for w in blocked)
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | line.startswith(p)
    return (
        (word_count(line) > min_words)
        & ~line.startswith(" ")
        & ~line.startswith("\t")
        & ~starts
        & ~F.lower(line).rlike(blocked_re)
    )


def filter_article_lines(
    c, min_words: int = 10, blocked: list[str] = BLOCKED_WORDS, prefixes: list[str] = FOOTER_PREFIXES
) -> Column:
    """Keep article lines of more than ``min_words`` words that are not indented, footers or boilerplate."""
    lines = F.split(_col(c), "\n")
    return F.array_join(F.filter(lines, lambda l: _article_line_kept(l, min_words, blocked, prefixes)), "\n")


def cut_at_footer(c, min_words: int = 5, prefixes: list[str] = FOOTER_PREFIXES) -> Column:
    """Skip short or indented lines, and stop at the first remaining footer line."""
    lines = F.filter(
        F.split(_col(c), "\n"),
        lambda l: (word_count(l) > min_words) & ~l.startswith(" ") & ~l.startswith("\t"),
    )
    is_footer = F.transform(
        lines, lambda l: F.exists(_lit_array(prefixes), lambda p: F.startswith(l, p))
    )
    stop = F.array_position(is_footer, True)
    kept = F.when(stop > 0, F.slice(lines, 1, stop - 1)).otherwise(lines)
    return F.array_join(kept, "\n")


def letter_digit_tokens(c, min_len: int = 2) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits of at least ``min_len`` characters."""
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.filter(runs, lambda t: F.char_length(t) >= min_len)


def word_tokens(c, min_len: int = 2) -> Column:
    """Lower-cased maximal runs of word characters (letters, digits, underscore)."""
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(rf"([{WORD_CHAR}]+)"), 1)
    return F.filter(runs, lambda t: F.char_length(t) >= min_len)


def search_tokens(c) -> Column:
    """Lower-cased tokens split at every character that is not a letter, digit, ``#`` or ``_``."""
    return F.filter(F.split(F.lower(_col(c)), r"[^\p{L}\p{N}#_]+"), lambda t: t != "")


def extract_span(c, pattern: str, group: int = 1) -> Column:
    """The first match of ``pattern`` (its ``group``), or an empty string."""
    return F.regexp_extract(_col(c), pattern, group)


def strip_headings(c) -> Column:
    """Delete ``== heading ==`` markers and newlines from wiki-style text."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"=+[^=\n]*=+", ""), r"\n", "")
