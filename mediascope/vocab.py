"""Word lists the jobs share."""

# Topic terms that make a post or article relevant: Ukraine, refugees, fleeing, migration and asylum,
# in German, Italian, French and English, matched as lower-case substrings.
RELEVANCE_TERMS = [
    "ukraine", "ucraina", "ukrainer", "ukrainerin", "ukrainien", "ukrainienne", "ukrainian",
    "flüchtling", "réfugié", "fugitif", "rifugiato", "flüchten", "fuggire", "fuir",
    "migrant", "migrieren", "migrer", "migrare", "asyl", "asilo", "asile", "asylum",
]

# Stems that mark a chat message as part of the refugee subset in weekly volume comparisons.
SUBSET_STEMS = ["ukrain", "flücht", "asyl"]

# The six corpus languages whose stopwords are removed; ``country`` holds country names.
CORPUS_LANGS = ["de", "fr", "it", "en", "ru", "uk"]
