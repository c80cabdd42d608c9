"""Small made-up texts for the tests: random words with copies, shared passages and odd rows."""

import random

WORDS = ["the", "river", "Über", "runs", "sea", "of", "and", "stone", "été", "light", "7", "a", "green", "hill", "to"]


def words(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s"]) for _ in range(n))


def mixed_texts(seed=1, n=40):
    rng = random.Random(seed)
    passage = words(rng, 90)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(n)]
    texts += [words(rng, 30) + " " + passage + "\n" + words(rng, 25) for _ in range(8)]
    texts += [passage[3:], passage * 2, "la " * 400, "x" * 900, "é" * 300]
    texts += [texts[0], texts[0], texts[3], None, "", " \n\t", "one"]
    near = texts[5].split(" ")
    for _ in range(5):
        changed = list(near)
        changed[rng.randrange(len(near))] = "changed" + str(rng.random())
        texts.append(" ".join(changed))
    return texts
