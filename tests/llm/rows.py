"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    known = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    return [rng.choice(known) for _ in range(n)]


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "one", "One", "two words", "é ü 日本", "same same " * 40, "x" * 5000, "a\x0bb\x0cc", "word\n\nword\nword"]


def documents_with_copies(seed: int = 1) -> list[tuple[int, str | None]]:
    """Odd texts, plain texts, exact copies, near copies and texts that share one line."""
    rng, texts = random.Random(seed), odd_texts()
    line = " ".join(made_up_words(99, 12))
    for k in range(12):
        words = made_up_words(seed * 100 + k, rng.randint(20, 120))
        texts.append(" ".join(words))
        for _ in range(k % 4):
            near = list(words)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(["new", "other", "changed"])
            texts.append(" ".join(near).upper() if k % 2 else " ".join(near))
        texts.append(line + "\n" + " ".join(words[:15]))
    ids = random.Random(seed + 7).sample(range(-50, 10_000), len(texts))
    return list(zip(ids, texts))
