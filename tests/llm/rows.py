"""Small made-up documents for the corpus tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, slot string, Fingerprint string, n_hit string"


def sentence(rng, n, words=None):
    words = words or [a + b + c for a in ("ba", "ke", "lo", "mi", "é") for b in ("ra", "st", "no") for c in ("n", "ti", "x9")]
    return " ".join(rng.choice(words) for _ in range(n))


def odd_documents(seed=1, n=40):
    """Texts of 0 to 60 words with copies, near copies, null, empty, blank and one long text, and extra columns."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(1, 60)) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " end", "Start. " + texts[2].upper(), None, "", "  \n\t ", None, "!!! ???"]
    texts.append(sentence(rng, 4000))
    docs = [(i, t, "s", "f", None) for i, t in enumerate(texts)]
    return docs + [docs[3], (None, texts[4], None, None, None)]  # a repeated row and a missing id
