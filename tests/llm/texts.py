"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, row string"


def documents(n: int = 120, seed: int = 3) -> list[tuple]:
    """Made-up texts with copies, near copies, nulls, empty and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    sentence = lambda k: " ".join(rng.choice(words) for _ in range(k))
    rows = [
        (1, None, "b", "x"), (2, "", "b", "x"), (3, " \t\n", None, None), (4, "one", "a", "x"), (5, "One", "a", "x"),
        (6, "one two", "a", "x"), (7, "o ne", "c", "x"), (8, "a b \x1c c'll 12  \n", "a", "x"), (9, "日本語 テキスト😀 ok", "a", "x"),
    ]
    base = sentence(400)
    for i in range(10, n):
        kind = i % 6
        text = sentence(rng.randint(1, 60))
        if kind == 1:
            text = base if i % 4 else base.replace(" ", "\n ", 5)
        elif kind == 2:
            text = base + " " + rng.choice(words)
        rows.append((i, text, rng.choice("abcd") if i % 3 else "a", "x"))
    rows.append((n, sentence(9000), "a", "x"))
    rows.append((n + 1, "y" * 3000 + " " + sentence(300), "a", "x"))
    rows += [rows[20], rows[20]]
    return rows
