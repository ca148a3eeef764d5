"""Synthetic documents and brute-force reference implementations for testing the operators."""

import random
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from textlens.llm.tokenizer import resolve_tokenizer_path

SYLLABLES = "ka lo mi ren tu sha vel or en is ün é ña".split()
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "One",
        "two words",
        "1234 5678 !?",
        "\ufeffmark \x00 nul \u00a0 no-break \u2003 wide \u0085 next 🙂 漢字 e\u0301 ΟΔΟΣ İ",
        "it's  <|endoftext|> they'll   <|endoftext|><|startoftext|>x \n\n y ",
        base,
        base,
        base.upper(),
        base.replace(" ", " \n"),
        *(apply_random_edits(base, seed, 1 + 2 * seed) for seed in range(8)),
        *(
            f"{generate_text(seed, 10 * seed)} {passage} {generate_text(-seed - 1, 40)}"
            for seed in range(6)
        ),
        f"{generate_text('twice', 50)} between {generate_text('twice', 50)}",
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "la " * 500,
        "é" * 3000,
        f"{generate_text('long', 30_000)} {passage}",
    ]
    duplicate_text = generate_text("repeated", 70)
    id_edge_cases = [
        (None, generate_text("no id", 50)),
        (None, None),
        (None, base),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_text("same id", 45)),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]
    return [*enumerate(texts), *id_edge_cases]


def rows_match(actual, expected) -> bool:
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    return True


def repeated_window_masks(sequences, width: int) -> list[list[bool]]:
    """Return a mask per sequence marking the symbols covered by a repeated window."""
    counts = Counter(
        seq[i : i + width] for seq in sequences for i in range(len(seq) - width + 1)
    )
    masks = []
    for seq in sequences:
        masks.append([False] * len(seq))
        for i in range(len(seq) - width + 1):
            if counts[seq[i : i + width]] > 1:
                masks[-1][i : i + width] = [True] * width
    return masks


def mask_to_spans(mask) -> list[dict]:
    spans, start = [], 0
    for flag, group in groupby(mask):
        end = start + len(list(group))
        spans += [{"start": start, "end": end}] * flag
        start = end
    return spans


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def get_shingles(text: str | None, width: int) -> set:
    words = tuple(re.findall(WORD_PATTERN, lower_ascii(text)))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
    }


def find_similar_groups(rows, width: int, threshold: str) -> list[list[int]]:
    """Return the row indices of each connected component, using all-pairs Jaccard similarity."""
    shingles = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return [
        [i for i, row_label in enumerate(labels) if row_label == label]
        for label in set(labels)
    ]


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
