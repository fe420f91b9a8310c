"""Texts made up for the tests, and a corpus with every kind of odd row."""

import random
from functools import cache

SYLLABLES = "ka lo mi su te ra no vi ché ßa".split()
# Extra columns besides doc_id and text, named to collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count rank digest start score length n_lines marked keep role others block".split()
)
EDGE_CASE_SCHEMA = ", ".join(
    ["doc_id long", "text string", *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)


def words(num_words: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed) -> str:
    """Generate `num_words` random words, split into nine-word sentences."""
    return " ".join(
        word + "." * (i % 9 == 8) for i, word in enumerate(words(num_words, seed))
    )


def replace_words(text: str, positions, seed) -> str:
    """Return the text with the words at the given positions replaced."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


@cache
def odd_texts() -> dict[int, str]:
    """Return the expected text per doc_id for `make_edge_case_rows`, cleaned and deduplicated."""
    passage = generate_text(90, "passage")
    notice = "All Rights Reserved É"
    base = generate_text(200, "base")
    texts = {
        -5: "",
        0: "",
        1: " \t\r\n\x0b\x0c",
        2: "one",
        3: "ONE",
        4: "\x00 😀 <|endoftext|>",
    }
    texts |= {
        5: "a" * 450,
        6: "ab " * 700,
        7: generate_text(40_000, "long") + "\n" + passage,
    }
    texts |= {10 + n: base for n in range(3)}
    texts |= {
        20 + n: replace_words(base, range(10, 10 + 30 * n, 30), n) for n in range(1, 7)
    }
    texts |= {
        30 + n: f"{generate_text(80, n)} {passage} {generate_text(60, n + 100)}"
        for n in range(5)
    }
    texts |= {
        40 + n: f"{generate_text(30, n + 0.5)}\n {notice}\r\n\n{notice.upper()}"
        for n in range(10)
    }
    texts |= {
        50 + n: f"nine times\n{generate_text(30, n + 0.25)}\nnine times"
        for n in range(9)
    }
    return texts | {2**62: f"{notice.lower()}\n{generate_text(20, 'last')}"}


def make_edge_case_rows() -> list[tuple]:
    """Build rows that include a null text, a null ID, a duplicate row and an ID with two texts."""
    rows = list((odd_texts() | {0: None}).items())
    rows += [
        (None, odd_texts()[10]),
        (50, odd_texts()[50]),
        (2, "a lesser text"),
        (3, None),
    ]
    return [
        (*row, *[None if i % 2 else "x"] * len(CONFLICTING_COLUMNS))
        for i, row in enumerate(rows)
    ]


def index_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
