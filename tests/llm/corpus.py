"""Small made-up documents for the tests, with the rows that real tables surprise with."""

import random

SYLLABLES = ("ba", "de", "ki", "lo", "mu", "ra", "se", "ti", "vo", "zan")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def replaced(text: str, every: int) -> str:
    """The text with each n-th word replaced."""
    return " ".join(f"new{i}" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def odd_rows() -> list[tuple]:
    """(doc_id, text, component_id, score): the last two clash with names of results."""
    copy = prose(1, 60)
    texts = {
        0: copy, 1: copy, 2: None, 3: "", 4: " \n\t ", 5: "one", 6: prose(2, 4000), 7: copy + " tail", 8: "\n\n", 9: "... 123",
        10: "été Straße ñandú\n漢字 emoji 🙂   x́", 11: copy.upper(),
    }
    rows = [(i, t, "x", None) for i, t in texts.items()]
    return [*rows, rows[0], (None, prose(3, 30), None, 1.0)]


ODD_SCHEMA = "doc_id long, text string, component_id string, score double"
