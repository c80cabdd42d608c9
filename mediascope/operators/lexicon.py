"""Built-in stand-in models for the scoring jobs.

The scoring jobs accept any model loader (see ``inference``); production runs
plug in multilingual transformer models. These defaults need no downloaded
weights, so every job also runs offline and in tests:

- ``sentiment_model``: word-lexicon scores for negative, neutral, positive.
- ``emotion_model``: word-lexicon scores for anger, joy, optimism, sadness.
- ``entity_model``: rule tagger for dates, organisations, places and people.
- ``translation_model``: word glossary to English; unknown words pass through.

They are deliberately small and simple. A lexicon entry of four or more
characters matches every token starting with it (so a stem covers its
inflections); a shorter entry must equal the token.
"""

from __future__ import annotations

import math
import re
import sys

from pyspark import cloudpickle

# Python workers may not have this package installed, so the code that runs inside them travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"\w+", re.UNICODE)

SENTIMENT_LABELS = ["negative", "neutral", "positive"]
EMOTION_LABELS = ["anger", "joy", "optimism", "sadness"]

# Polar words and stems in English, German, French, Italian, Russian and Ukrainian.
SENTIMENT_LEXICON = {
    "positive": [
        "good", "great", "excellent", "wonderful", "love", "lovely", "happy", "amazing", "fantastic", "best", "beautiful",
        "thank", "glad", "perfect", "nice", "awesome", "brilliant", "delight", "enjoy", "pleased", "superb", "welcome",
        "gut", "großartig", "grossartig", "ausgezeichnet", "wunderbar", "wundervoll", "liebe", "glücklich", "toll",
        "fantastisch", "super", "schön", "danke", "dankbar", "freude", "freuen", "perfekt", "prima", "herrlich", "hervorragend",
        "bon", "bonne", "excellent", "merveill", "magnifique", "aime", "heureu", "génial", "fantastique", "parfait",
        "merci", "joie", "ravi", "formidable", "superbe", "belle", "content",
        "buon", "ottim", "eccellent", "meraviglios", "amo", "felic", "fantastic", "perfett", "grazie", "bellissim",
        "stupend", "contento", "gioia", "splendid",
        "хорош", "отличн", "прекрасн", "замечательн", "люблю", "счастл", "рад", "спасибо", "великолепн", "чудесн",
        "лучш", "радост",
        "добр", "чудов", "відмінн", "щаслив", "радий", "рада", "дякую", "найкращ", "радіс", "гарн",
    ],
    "negative": [
        "bad", "terrible", "awful", "horrible", "hate", "sad", "worst", "poor", "disgust", "angry", "fail", "ugly",
        "disaster", "dreadful", "pathetic", "useless", "cruel", "shame", "scandal",
        "schlecht", "schrecklich", "furchtbar", "grauenhaft", "hass", "traurig", "schlimm", "wütend", "katastroph",
        "entsetz", "ärger", "elend", "mies", "enttäusch", "skandal",
        "mauvais", "terrible", "horrible", "affreu", "déteste", "triste", "pire", "nul", "dégoût", "colère",
        "catastroph", "échec", "honte", "scandale",
        "cattiv", "terribil", "orribil", "odio", "trist", "peggior", "schifo", "arrabbiat", "disastr", "pessim",
        "brutt", "vergogn", "delus",
        "плох", "ужасн", "кошмар", "ненавиж", "грустн", "печал", "худш", "отвратит", "катастроф", "страшн", "позор",
        "поган", "жахлив", "ненавид", "сумн", "гірш", "огидн", "ганьб",
    ],
}

# Emotion words and stems in the same six languages.
EMOTION_LEXICON = {
    "anger": [
        "angry", "anger", "furious", "rage", "hate", "outrage", "annoy", "mad",
        "wütend", "wut", "zorn", "ärger", "hass", "empör",
        "colère", "furieu", "haine", "énervé", "enrag",
        "arrabbiat", "rabbia", "furios", "odio",
        "злюсь", "злост", "гнев", "ярост", "бесит", "ненавиж",
        "злість", "гнів", "лють", "ненавид",
    ],
    "joy": [
        "happy", "joy", "glad", "delight", "love", "fun", "wonderful", "enjoy",
        "freude", "froh", "glücklich", "fröhlich", "spaß", "liebe",
        "joie", "heureu", "ravi", "content", "aime",
        "gioia", "felic", "allegr", "amo",
        "радост", "счастл", "весел", "рад", "люблю",
        "радіс", "щаслив", "радий", "рада",
    ],
    "optimism": [
        "hope", "optimis", "confident", "future", "better", "improve", "believe", "tomorrow",
        "hoffnung", "hoffe", "zuversicht", "besser", "zukunft",
        "espoir", "espère", "avenir", "meilleur", "confian",
        "speranz", "spero", "fiduci", "futuro", "miglior",
        "надежд", "надеюсь", "будущ", "лучше",
        "надія", "сподіва", "майбутн", "краще",
    ],
    "sadness": [
        "sad", "sorrow", "grief", "cry", "tears", "lonely", "depress", "mourn",
        "traurig", "trauer", "weinen", "tränen", "einsam",
        "triste", "tristesse", "pleur", "chagrin",
        "trist", "piang", "lacrim", "solitud",
        "грусть", "грустн", "печал", "плач", "слез", "тоск",
        "сум", "сльоз", "самотн",
    ],
}


def _matcher(entries: list[str]):
    exact = {e.lower() for e in entries if len(e) < 4}
    stems = tuple(sorted({e.lower() for e in entries if len(e) >= 4}))

    def hit(token: str) -> bool:
        return token in exact or token.startswith(stems)

    return hit


class LexiconClassifier:
    """Scores per label from counts of lexicon words among the first ``max_tokens`` tokens.

    ``weights`` maps every label to ``{label: weight}`` over the lexicon
    classes; ``bias`` is added per label. The output is one raw score per
    label, in ``labels`` order; the jobs turn scores into probabilities.
    """

    def __init__(self, labels: list[str], lexicon: dict[str, list[str]], weights: dict[str, dict[str, float]],
                 bias: dict[str, float] | None = None, max_tokens: int = 512):
        self.labels = labels
        self.classes = sorted(lexicon)
        self.hits = {c: _matcher(words) for c, words in lexicon.items()}
        self.weights = weights
        self.bias = bias or {}
        self.max_tokens = max_tokens

    def scores(self, text: str) -> list[float]:
        counts = dict.fromkeys(self.classes, 0)
        for i, m in enumerate(WORD.finditer(text.lower())):
            if i >= self.max_tokens:
                break
            tok = m.group(0)
            for c in self.classes:
                if self.hits[c](tok):
                    counts[c] += 1
        return [
            self.bias.get(label, 0.0) + sum(w * counts[c] for c, w in self.weights.get(label, {}).items())
            for label in self.labels
        ]

    def predict(self, texts: list[str]) -> list[list[float]]:
        return [self.scores(t) for t in texts]


def sentiment_model() -> LexiconClassifier:
    """Three-class sentiment: polar words push their class; neutral wins when none occur."""
    return LexiconClassifier(
        SENTIMENT_LABELS, SENTIMENT_LEXICON,
        weights={"negative": {"negative": 1.5, "positive": -0.5}, "positive": {"positive": 1.5, "negative": -0.5}},
        bias={"neutral": 0.75},
    )


def emotion_model() -> LexiconClassifier:
    """Four-class emotion scores; each class is pushed by its own words."""
    return LexiconClassifier(EMOTION_LABELS, EMOTION_LEXICON, weights={c: {c: 1.0} for c in EMOTION_LABELS})


# Month names in English, German, French, Italian, Russian (genitive) and Ukrainian (genitive), for date spans.
MONTHS = [
    "january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december",
    "januar", "februar", "märz", "mai", "juni", "juli", "oktober", "dezember",
    "janvier", "février", "mars", "avril", "juin", "juillet", "août", "septembre", "octobre", "novembre", "décembre",
    "gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno", "luglio", "agosto", "settembre", "ottobre", "dicembre",
    "января", "февраля", "марта", "апреля", "мая", "июня", "июля", "августа", "сентября", "октября", "ноября", "декабря",
    "січня", "лютого", "березня", "квітня", "травня", "червня", "липня", "серпня", "вересня", "жовтня", "листопада", "грудня",
]

# Places the tagger knows: countries and large cities of the project's region, in its languages.
PLACES = [
    "Ukraine", "Ukraina", "Україна", "Украина", "Schweiz", "Suisse", "Svizzera", "Switzerland", "Deutschland", "Germany",
    "Allemagne", "Germania", "Österreich", "Austria", "Autriche", "Polen", "Poland", "Pologne", "Polonia", "Russland",
    "Russia", "Russie", "Россия", "Росія", "Europa", "Europe", "Kyiv", "Kiev", "Київ", "Киев", "Kharkiv", "Харків", "Харьков",
    "Odesa", "Odessa", "Одеса", "Одесса", "Lviv", "Львів", "Львов", "Mariupol", "Маріуполь", "Мариуполь", "Bern", "Berne",
    "Zürich", "Zurich", "Genf", "Genève", "Ginevra", "Geneva", "Basel", "Bâle", "Lausanne", "Luzern", "Lucerne", "Lugano",
    "Berlin", "Berlino", "München", "Munich", "Wien", "Vienna", "Vienne", "Warschau", "Warsaw", "Varsovie", "Moskau",
    "Moscow", "Moscou", "Москва",
]

# Words that introduce a person's name.
PERSON_TITLES = [
    "Mr", "Mrs", "Ms", "Dr", "President", "Minister", "Herr", "Frau", "Präsident", "Bundesrat", "Bundesrätin",
    "Monsieur", "Madame", "Président", "Ministre", "Signor", "Signora", "Presidente", "Ministro",
    "президент", "министр", "президентка", "міністр",
]

# Word endings that mark an organisation name.
ORG_SUFFIXES = ["AG", "GmbH", "SA", "Inc", "Ltd", "Verein", "Stiftung", "Association", "Fondation", "Fondazione"]


class RuleEntityTagger:
    """Dates, organisations, places and people found by patterns and word lists.

    Spans are code-point offsets into the input text, in order and without
    overlap; earlier rules win where spans would overlap (dates, then places,
    then organisations, then people).
    """

    def __init__(self):
        month = "|".join(sorted((re.escape(m) for m in MONTHS), key=len, reverse=True))
        self.date = re.compile(
            r"\b(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{2,4}|\d{1,2}\.?\s+(?:" + month + r")(?:\s+\d{4})?"
            r"|(?:" + month + r")\s+\d{1,2}(?:\s+\d{4})?)\b",
            re.IGNORECASE | re.UNICODE,
        )
        place = "|".join(sorted((re.escape(p) for p in PLACES), key=len, reverse=True))
        self.place = re.compile(r"(?<!\w)(?:" + place + r")(?!\w)", re.UNICODE)
        suffix = "|".join(re.escape(s) for s in ORG_SUFFIXES)
        self.org = re.compile(
            r"(?<!\w)(?:[A-ZÄÖÜ][\w&-]*\s+){1,3}(?:" + suffix + r")(?!\w)|(?<!\w)[A-Z]{2,6}(?!\w)", re.UNICODE
        )
        title = "|".join(re.escape(t) for t in PERSON_TITLES)
        self.person = re.compile(r"(?<!\w)(?:" + title + r")\.?\s+((?:[A-ZÀ-ÞА-ЯІЇЄҐ][\w'-]+)(?:\s+[A-ZÀ-ÞА-ЯІЇЄҐ][\w'-]+)?)",
                                 re.UNICODE)

    def tag(self, text: str) -> list[dict]:
        spans: list[tuple[int, int, str, float]] = []

        def free(s: int, e: int) -> bool:
            return all(e <= a or s >= b for a, b, _, _ in spans)

        for rx, typ, score in ((self.date, "DATE", 0.9), (self.place, "LOC", 0.85), (self.org, "ORG", 0.6)):
            for m in rx.finditer(text):
                if m.end() > m.start() and free(m.start(), m.end()):
                    spans.append((m.start(), m.end(), typ, score))
        for m in self.person.finditer(text):
            s, e = m.start(1), m.end(1)
            if free(s, e):
                spans.append((s, e, "PER", 0.7))
        spans.sort()
        return [{"word": text[s:e], "type": t, "score": sc, "start": s, "end": e} for s, e, t, sc in spans]

    def predict(self, texts: list[str]) -> list[list[dict]]:
        return [self.tag(t) for t in texts]


def entity_model() -> RuleEntityTagger:
    return RuleEntityTagger()


# Frequent words of German, French, Italian, Russian and Ukrainian posts with their English translation.
GLOSSARY = {
    "de": {"und": "and", "ist": "is", "nicht": "not", "für": "for", "mit": "with", "die": "the", "der": "the", "das": "the",
           "ein": "a", "eine": "a", "auf": "on", "von": "of", "zu": "to", "im": "in the", "auch": "also", "es": "it",
           "wohnung": "apartment", "hilfe": "help", "krieg": "war", "flüchtlinge": "refugees", "asyl": "asylum",
           "arbeit": "work", "schule": "school", "kinder": "children", "familie": "family", "gastfamilie": "host family"},
    "fr": {"et": "and", "est": "is", "pas": "not", "pour": "for", "avec": "with", "le": "the", "la": "the", "les": "the",
           "un": "a", "une": "a", "sur": "on", "de": "of", "des": "of the", "du": "of the", "en": "in", "il": "he",
           "elle": "she", "logement": "housing", "aide": "help", "guerre": "war", "réfugiés": "refugees", "asile": "asylum",
           "travail": "work", "école": "school", "enfants": "children", "famille": "family"},
    "it": {"e": "and", "è": "is", "non": "not", "per": "for", "con": "with", "il": "the", "la": "the", "le": "the",
           "un": "a", "una": "a", "su": "on", "di": "of", "in": "in", "alloggio": "housing", "aiuto": "help",
           "guerra": "war", "rifugiati": "refugees", "asilo": "asylum", "lavoro": "work", "scuola": "school",
           "bambini": "children", "famiglia": "family"},
    "ru": {"и": "and", "не": "not", "для": "for", "с": "with", "в": "in", "на": "on", "что": "that", "это": "this",
           "он": "he", "она": "she", "как": "how", "по": "by", "из": "from", "жильё": "housing", "помощь": "help",
           "война": "war", "беженцы": "refugees", "работа": "work", "школа": "school", "дети": "children", "семья": "family"},
    "uk": {"і": "and", "не": "not", "для": "for", "з": "with", "в": "in", "на": "on", "що": "that", "це": "this",
           "він": "he", "вона": "she", "як": "how", "по": "by", "із": "from", "житло": "housing", "допомога": "help",
           "війна": "war", "біженці": "refugees", "робота": "work", "школа": "school", "діти": "children", "сім'я": "family"},
}

_CYRILLIC_UK = set("іїєґ")


class GlossaryTranslator:
    """Word-for-word translation to English from a glossary; unknown words and spacing pass through.

    The source language is guessed per text from the share of glossary words
    it contains (Ukrainian letters decide between Russian and Ukrainian).
    """

    def __init__(self, glossary: dict[str, dict[str, str]] = GLOSSARY):
        self.glossary = glossary

    def _lang(self, tokens: list[str], text: str) -> str | None:
        best, best_hits = None, 0
        for lang, words in self.glossary.items():
            hits = sum(1 for t in tokens if t in words)
            if hits > best_hits:
                best, best_hits = lang, hits
        if best in ("ru", "uk"):
            best = "uk" if any(ch in _CYRILLIC_UK for ch in text.lower()) else "ru"
        return best

    def translate(self, text: str) -> str:
        tokens = [m.group(0).lower() for m in WORD.finditer(text)]
        lang = self._lang(tokens, text)
        if lang is None:
            return text
        words = self.glossary[lang]

        def swap(m: re.Match) -> str:
            w = m.group(0)
            en = words.get(w.lower())
            if en is None:
                return w
            return en.capitalize() if w[:1].isupper() else en

        return WORD.sub(swap, text)

    def predict(self, texts: list[str]) -> list[str]:
        return [self.translate(t) for t in texts]


def translation_model() -> GlossaryTranslator:
    return GlossaryTranslator()


def softmax(values: list[float]) -> list[float]:
    """Plain-Python softmax, for checking the Spark-side expression."""
    top = max(values)
    exps = [math.exp(v - top) for v in values]
    total = sum(exps)
    return [e / total for e in exps]
