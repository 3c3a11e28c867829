"""Small documents made up for the tests, odd ones included."""

import random

DOCS = "doc_id long, text string, source string, row string, place long, score double"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """Near copies, exact copies, repeated rows and ids, nulls, empty and long texts.

    Some columns have names that operators may use inside.
    """
    base = words(1, 60)
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:58] + ["x", "y"]), " ".join(base[:40] + words(2, 20))]
    texts += ["", None, " \t\n", "two words", "Two  Words", "one", "x" * 50_000, " ".join(words(3, 9_000)), "é ß\u2003ü 😀 end"]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "r", i, 0.5) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[0], (0, "another text under the same id", "s0", None, None, None), (None, " ".join(base), None, None, None, None), (None, None, None, None, None, None)]
