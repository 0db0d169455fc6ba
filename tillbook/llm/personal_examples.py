"""Generate labelled PII training examples from an unannotated corpus.

Corpus text is labelled by the regex patterns and mixed with synthetic values. These supply formats
that no pattern covers, as well as negative examples of numbers and codes that aren't PII.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from tillbook.llm.personal_patterns import KINDS, Span, find_pattern_spans

# In a template, N is a digit, B a number up to 255, H a hex digit, W a word and P any character.
_PII_TEMPLATES = {
    "email": [
        "W@W.com",
        "W.W@W.W",
        "W_NN@W-W.org",
        "W.B@WN.W.net",
        "W[at]W.com",
        "W.W(at)W.W",
    ],
    "ip": ["B.B.B.B", "B.B.B.B", "B.B.N.B", "20HH:HHH:HHHH:H:HHHH:HHHH:HHH:HHHH"],
    "card": [
        "NNNNNNNNNNNNNNNN",
        "NNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN NNNNNN NNNNN",
    ],
    "phone": [
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNN NNNN",
        "+NNNNNNNNNNN",
        "+N-NNN-NNN-NNNN",
        "(NNN) NNN-NNNN",
        "NNN-NNN-NNNN",
        "NNN.NNN.NNNN",
        "0NN NNNN NNNN",
    ],
}
_NON_PII_TEMPLATES = [
    "N",
    "B",
    "B B B",
    "(B)",
    "19NN",
    "19NN-20NN",
    "20NN-NN-NN",
    "NN.NN.20NN",
    "NN/NN/NN",
    "NN:NN:NN",
    "NNNNN",
    "NNNNNNNN",
    "B,NNN,NNN",
    "B NNN NNN NNN",
    "B.NNN.NNN",
    "B.NNN.NNN,NN",
    "B.NNNNNNNNNNNN",
    "B.N.NNNNN.NNNN",
    "978-N-NN-NNNNNN-N",
    "$B.NN",
    "+N.N%",
    "N.N.",
    "N.B.N",
    "W-NN",
    "WWWWWWWWWWWW",
    "WWNWNN",
    "W_WNWWNW",
    "@W",
    "W.W",
    "www.W.com",
    "https://W.org/W/B",
    'W = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    "W=HHHHHHHHHHHHHHHHHH",
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "PPP",
    "PPPPPPPPPPPPPPPP",
]
_VALUES_PER_EXAMPLE = 6
_PLACEHOLDER = re.compile("[NBHWP]")


def generate_bootstrap_examples(
    texts: Sequence[str], count: int = 4_000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` (text, spans) examples from snippets of ``texts`` and synthetic values.

    One additional example is appended for each pattern match in ``texts``.
    """
    rng = Random(seed)
    word_lists = [words for text in texts if (words := _plain_words(text))]
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(_VALUES_PER_EXAMPLE):
            text += _sample_snippet(word_lists, rng)
            kind = rng.randrange(2 * len(KINDS))
            templates = (
                _PII_TEMPLATES[KINDS[kind]] if kind < len(KINDS) else _NON_PII_TEMPLATES
            )
            value = _fill_template(rng.choice(templates), rng)
            if kind < len(KINDS):
                spans.append((len(text), kind, len(text) + len(value)))
            text += value + rng.choice(
                [" ", " ", " ", ", ", ". ", "\n", f"{_random_punctuation(rng)} "]
            )
        examples.append((text, spans))
    return examples + [
        example for text in texts for example in _extract_pattern_examples(text)
    ]


def _extract_pattern_examples(
    text: str, context_chars: int = 40
) -> list[tuple[str, list[Span]]]:
    """Return each pattern match with its surrounding context, clipped at adjacent matches."""
    spans = find_pattern_spans(text, checksum=False)
    examples = []
    for i, (start, kind, end) in enumerate(spans):
        context_start = min(
            max(start - context_chars, spans[i - 1][2] if i else 0), start
        )
        context_end = max(
            min(
                end + context_chars,
                spans[i + 1][0] if i + 1 < len(spans) else len(text),
            ),
            end,
        )
        examples.append(
            (
                text[context_start:context_end],
                [(start - context_start, kind, end - context_start)],
            )
        )
    return examples


def _plain_words(text: str) -> list[str]:
    return [
        word
        for word in text.split(" ")
        if len(word) <= 40 and not re.search("[0-9@]", word)
    ]


def _sample_snippet(word_lists: Sequence[list[str]], rng: Random) -> str:
    """Sample consecutive corpus words, or occasionally random words, each followed by a space."""
    count = rng.choice([1, 2, 3, 5, 8, 12])
    if not word_lists or rng.random() < 0.2:
        return "".join(f"{_random_word(rng)} " for _ in range(count))
    words = rng.choice(word_lists)
    start = rng.randrange(len(words))
    return "".join(f"{word} " for word in words[start : start + count])


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "N": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: _random_word(rng),
        "P": lambda: chr(rng.randrange(140)),
    }
    value = _PLACEHOLDER.sub(lambda match: generators[match[0]](), template)
    return value.upper() if rng.random() < 0.1 else value


def _random_word(rng: Random) -> str:
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    return word.title() if rng.random() < 0.2 else word


def _random_punctuation(rng: Random) -> str:
    return rng.choice("!\"#$%&')*;>?]|") * rng.randint(1, 3)
