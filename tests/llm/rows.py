"""Small tables with nulls, blanks, repeated rows and clashing column names; all texts are made up for the tests."""

from __future__ import annotations

import numpy as np

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, tree string, digest string, question int, ids string"


def odd_rows(count: int = 700) -> list[tuple]:
    random = np.random.default_rng(11)
    words = ["the", "The", "of", "Haus", "größe", "don't", "42", "x-ray", "漢字", "naïve", "\n", "  "] + [f"w{at}y{at % 7}" for at in range(200)]
    texts = [" ".join(random.choice(words, size)) for size in random.integers(1, 60, count)]
    texts += [None, "", " \t\n ", "a" * 700, "no   break\x85next", "\x00 zero", texts[3], " ".join(random.choice(words, 9000))]
    langs = [None, "de", "en", "en", "en", "z", "é"]
    rows = [(at, text, None if at % 9 == 0 else f"s{at % 4}", langs[at % 7], None if at % 11 == 0 else len(text or ""), "t", "d", 1, "i")
            for at, text in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "without an id", None, "en", 3, "t", "d", 1, "i"), (5, "another text", "s1", "z", 2, "t", "d", 1, "i")]
