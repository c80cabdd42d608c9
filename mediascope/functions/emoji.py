"""Short names of emoji, by rule where there is one.

Most emoji are called like their character; ``OTHER_NAMES`` has common ones that aren't. Flags are named after the country,
skin tones follow the name, and people joined with an object or a gender sign become one name. A sequence without a name of
its own gets those of its parts.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import SparkSession

BLOCKS = [(0x2300, 0x23FF), (0x2600, 0x27BF), (0x2B00, 0x2BFF), (0x1F000, 0x1F1E5), (0x1F200, 0x1F3FA), (0x1F400, 0x1FAFF)]
# Emoji whose short name differs from the name of their character.
OTHER_NAMES = {
    "❤": "red heart", "💙": "blue heart", "💛": "yellow heart", "💚": "green heart", "💜": "purple heart", "🖤": "black heart",
    "💔": "broken heart", "💕": "two hearts", "🙏": "folded hands", "👍": "thumbs up", "👎": "thumbs down", "👏": "clapping hands",
    "👋": "waving hand", "👌": "OK hand", "👊": "oncoming fist", "✊": "raised fist", "✌": "victory hand", "💪": "flexed biceps",
    "🙌": "raising hands", "🤝": "handshake", "👉": "backhand index pointing right", "👈": "backhand index pointing left",
    "👆": "backhand index pointing up", "👇": "backhand index pointing down", "🏠": "house", "🚂": "locomotive", "🚗": "automobile",
    "🚌": "bus", "🚑": "ambulance", "✅": "check mark button", "✔": "check mark", "❌": "cross mark", "❗": "red exclamation mark",
    "❓": "red question mark", "⚠": "warning", "☀": "sun", "☁": "cloud", "⭐": "star", "🌟": "glowing star", "⚡": "high voltage",
    "🌍": "globe showing Europe-Africa", "🌎": "globe showing Americas", "🌏": "globe showing Asia-Australia", "🎉": "party popper",
    "📢": "loudspeaker", "📣": "megaphone", "📌": "pushpin", "📍": "round pushpin", "📞": "telephone receiver", "☎": "telephone",
    "📱": "mobile phone", "💻": "laptop", "✉": "envelope", "📷": "camera", "📅": "calendar", "⏰": "alarm clock", "💰": "money bag",
    "😂": "face with tears of joy", "😁": "beaming face with smiling eyes", "😀": "grinning face", "😃": "grinning face with big eyes",
    "😄": "grinning face with smiling eyes", "😆": "grinning squinting face", "😅": "grinning face with sweat", "😉": "winking face",
    "😍": "smiling face with heart-eyes", "😘": "face blowing a kiss", "😋": "face savoring food", "😎": "smiling face with sunglasses",
    "😭": "loudly crying face", "😡": "enraged face", "😠": "angry face", "😱": "face screaming in fear", "😳": "flushed face",
    "😔": "pensive face", "😞": "disappointed face", "😴": "sleeping face", "🤣": "rolling on the floor laughing", "☺": "smiling face",
    "🙄": "face with rolling eyes", "😏": "smirking face", "😇": "smiling face with halo", "💩": "pile of poo", "💀": "skull",
    "👀": "eyes", "💯": "hundred points", "💥": "collision", "💡": "light bulb", "🎁": "wrapped gift", "🌹": "rose", "🌻": "sunflower",
    "👨": "man", "👩": "woman", "🧑": "person", "👮": "police officer", "👷": "construction worker", "🏃": "person running",
    "🚶": "person walking", "🤷": "person shrugging", "🤦": "person facepalming", "🙋": "person raising hand", "🏳": "white flag",
}
# What a person with one of these objects is called.
ROLES = {
    "⚕": "health worker", "⚖": "judge", "✈": "pilot", "🌾": "farmer", "🍳": "cook", "🎓": "student", "🎤": "singer", "🎨": "artist",
    "🏫": "teacher", "🏭": "factory worker", "💻": "technologist", "💼": "office worker", "🔧": "mechanic", "🔬": "scientist",
    "🚀": "astronaut", "🚒": "firefighter",
}
PEOPLE = {"👨": "man", "👩": "woman", "🧑": ""}
SIGNS = {"♂": "man", "♀": "woman"}
TONES = {"🏻": "light skin tone", "🏼": "medium-light skin tone", "🏽": "medium skin tone", "🏾": "medium-dark skin tone", "🏿": "dark skin tone"}
JOINER, STYLE = "‍", "️"

_ONE = "[" + "".join(rf"\x{{{lo:X}}}-\x{{{hi:X}}}" for lo, hi in BLOCKS) + "]"
_DRESSED = _ONE + r"[\x{FE0F}\x{1F3FB}-\x{1F3FF}]*"
# Whole emoji, as long as possible: two letters of a flag, or characters with their tones, joined or not.
SEQUENCE = rf"[\x{{1F1E6}}-\x{{1F1FF}}]{{2}}|{_DRESSED}(?:\x{{200D}}{_DRESSED})*"
PART = _ONE


def flag(code: str) -> str:
    """The flag of a two-letter country code."""
    return "".join(chr(0x1F1E6 + ord(letter) - 65) for letter in code)


@lru_cache(maxsize=1)
def names() -> dict[str, str]:
    """Names of all emoji but flags, without skin tones and style marks, with underscores for spaces."""
    found = {chr(c): unicodedata.name(chr(c), "").lower() for lo, hi in BLOCKS for c in range(lo, hi + 1)}
    found |= OTHER_NAMES | TONES
    for person, who in PEOPLE.items():
        found |= {person + JOINER + thing: f"{who} {role}".strip() for thing, role in ROLES.items()}
    for sign, who in SIGNS.items():
        for one, name in OTHER_NAMES.items():
            if name.startswith("person ") or name in ("police officer", "construction worker"):
                found[one + JOINER + sign] = f"{who} {name.removeprefix('person ')}"
    return {k: v.replace(" ", "_") for k, v in found.items() if v}


def flag_names(spark: SparkSession) -> dict[str, str]:
    """Names of the flags of all countries, which Java knows."""
    locale = spark.sparkContext._jvm.java.util.Locale
    codes = list(locale.getISOCountries())
    return {flag(code): "flag: ".replace(" ", "_") + locale("", code).getDisplayCountry(locale.ENGLISH).replace(" ", "_") for code in codes}
