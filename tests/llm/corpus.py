"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

SCHEMA = "doc_id bigint, text string, source string"

# Names the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc size rank lane draw bucket position origin copies digest counts words removed kept target
    n_words base_failed anomaly_score tie_break set_id shard slot col pos token_ids n_tokens a.b
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = _make_word(rng.randrange(10**6))
    return " ".join(words)


def numbered(texts):
    return [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in enumerate(texts)]


def edge_case_rows():
    """Return rows covering nulls in every column; empty, blank and long texts; and duplicate texts, rows and IDs."""
    passage = generate_text(1, 90)
    article = generate_text(2, 200)
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "one", ""),
        (5, "ONE", "Web"),
        (6, article, "web"),
        (7, article, "books"),
        (8, apply_random_edits(article, 3, 2), "books"),
        (9, article.upper().replace(" ", "\n "), None),
        (10, f"{generate_text(4, 70)} {passage} {generate_text(5, 40)}", "wéb"),
        (11, f"{passage}\n\n{generate_text(6, 60)}", "\U0001f600"),
        (12, generate_text(7, 60), "web"),
        (12, generate_text(7, 60), "web"),
        (13, generate_text(8, 60), "web"),
        (13, generate_text(9, 60), "books"),
        (None, generate_text(10, 80), "web"),
        (None, generate_text(11, 80), "￿"),
        (None, article, "web"),
        (None, None, None),
        (-(2**63), "é ß İ ΣΑΣ  x\x00y \U0001f600 é 日本語\x1c\x85 " * 30, "web"),
        (2**63 - 1, "spam " * 300, "web"),
        (14, "a" * 3000, "web"),
        (15, f"{generate_text(12, 30_000)} {passage}", "books"),
    ]


def _make_word(number):
    syllables = ["ka", "lo", "mi", "ne", "tu", "ra", "si", "po", "é", "un"]
    return "".join(syllables[int(digit)] for digit in str(number))
