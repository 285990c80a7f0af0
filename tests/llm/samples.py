"""Small made-up texts for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, words):
    """Made-up words in a fixed random order."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprstvz") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
                    for _ in range(words))


def edited(text, seed, changes):
    """``text`` with some words replaced by others."""
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"x{draw.randrange(10 ** 6)}"
    return " ".join(words)


def odd_documents():
    """Documents with NULLs, empty, blank, tiny and very long texts, copies and near copies."""
    base, other = prose(1, 220), prose(2, 160)
    texts = [None, "", " \t\n ", "one", "One", "one two three", "Ünï çödé ñandú 漢字 語", base, base,
             base.upper(), edited(base, 3, 2), edited(base, 4, 5), edited(base, 5, 12), other,
             other + " " + base, prose(6, 90) + "\n" + " ".join(base.split()[20:120]),
             " ".join(["again"] * 300), prose(7, 30000), prose(8, 49), prose(8, 50), prose(8, 51)]
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b"][i % 3]) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[13], (None, base, "en", "a"), (None, None, None, None)]
