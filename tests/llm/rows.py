"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length long, row_no string, slot string"

ODD_TEXTS = [
    None, "", " \n\t ", "word", "it's 42 o'clock, isn't it?", "a <|endoftext|> b<|ENDOFTEXT|>c", "Straße ÉTÉ naïve Ὀδυσσεύς ΣΑΣ İstanbul 東京",
    "ét́  x y", "tab\tand\x0bvertical\x0cfeed", "x" * 5000, "on and on " * 3000, "\x00 nul \x1f unit",
]


def odd_documents() -> list[tuple]:
    """Nulls in every column, empty, tiny and very long texts, repeated rows and ids, and clashing extra columns."""
    rng = random.Random(5)
    words = ["the", "of", "house", "river", "and", "stone", "to", "light", "walked", "under", "in", "green", "is", "a"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "de", None, "xx"]), rng.choice(["a", "b", "b", "b", None]), None, 7, "r", None) for i, t in enumerate(texts)]
    return [*rows, rows[20], rows[20], (21, "another text under a used id", "en", "c", 1, None, None, "s"), (None, "no id here " * 9, None, None, None, None, None, None)]
