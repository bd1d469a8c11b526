"""Statistical tests that distinguish encoded random bytes from words, identifiers and patterns.

Each test measures how far a string deviates from i.i.d. uniform symbols of its encoding, and Fisher's method combines
the results into one z-score. The score is near 0 for random strings of any length, and grows with the square root of
the length for structured strings. Passing the tests is therefore weak evidence for a short string and strong evidence
for a long one. `structure_p_value` quantifies this as the probability that a structured string of the same length
would look at least as random. `benjamini_hochberg` controls the false discovery rate over these p-values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Alphabets of common encodings, smallest first, with symbols ordered by value.
ALPHABETS = {
    "base16": digits + "abcdef",
    "base16-upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36-upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Per-symbol counts are sparse for short strings, so uniformity is also tested over these coarser bins.
_SYMBOL_CLASSES = ("aeiou", "AEIOU", ascii_lowercase, ascii_uppercase, digits, "+/-_")

# Minimum z-score / sqrt(length) for a string to be considered structured.
MIN_EFFECT_SIZE = 0.75


class Encoding(NamedTuple):
    """An alphabet with its byte-to-value and value-to-class lookup tables."""

    name: str
    symbols: frozenset[str]
    values: bytes
    classes: np.ndarray


def _build_encoding(name: str, alphabet: str) -> Encoding:
    classes = [
        next(members for members in _SYMBOL_CLASSES if symbol in members)
        for symbol in alphabet
    ]
    values = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    return Encoding(
        name, frozenset(alphabet), values, np.unique(classes, return_inverse=True)[1]
    )


_ENCODINGS = [_build_encoding(name, alphabet) for name, alphabet in ALPHABETS.items()]


def infer_encoding(candidate: str) -> Encoding | None:
    """Return the smallest encoding that covers the string, or None if none does or it is a plain number or word."""
    if (
        candidate.isdigit()
        or candidate.isalpha()
        and (candidate[1:].islower() or candidate.isupper())
    ):
        return None
    return next(
        (encoding for encoding in _ENCODINGS if encoding.symbols.issuperset(candidate)),
        None,
    )


def _pearson_chi_squared(
    observed: np.ndarray, expected: np.ndarray | float
) -> tuple[float, int]:
    return float(((observed - expected) ** 2 / expected).sum()), len(observed) - 1


def run_randomness_tests(
    candidate: str, encoding: Encoding
) -> dict[str, tuple[float, int]]:
    """Return each test's statistic (approximately chi-squared for a random string) and degrees of freedom."""
    values = np.frombuffer(candidate.encode().translate(encoding.values), np.uint8)
    alphabet_size = len(encoding.symbols)
    n_pairs = len(values) - 1
    counts = np.bincount(values, minlength=alphabet_size)
    expected = len(values) / alphabet_size
    standardized = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    sign_changes = np.count_nonzero(np.diff(standardized > 0))
    return {
        "symbols": _pearson_chi_squared(counts, expected),
        "classes": _pearson_chi_squared(
            np.bincount(encoding.classes, counts),
            np.bincount(encoding.classes) * expected,
        ),
        "runs": ((2 * sign_changes - n_pairs) ** 2 / n_pairs, 1),
        "serial": (float(standardized[1:] @ standardized[:-1]) ** 2 / n_pairs, 1),
    }


def chi_squared_to_z_score(statistic: float, dof: int) -> float:
    """Convert a chi-squared statistic to a z-score with about the same upper-tail probability, even in the far tail."""
    ratio = max(statistic / dof, 1e-9)
    signed_root = math.copysign(
        math.sqrt(max(dof * (ratio - 1 - math.log(ratio)), 0.0)), ratio - 1
    )
    return signed_root + math.sqrt(2 / (9 * dof))


def _log_upper_tail(z_score: float) -> float:
    return (
        math.log(math.erfc(z_score / math.sqrt(2)) / 2)
        if z_score < 30
        else -(z_score**2) / 2
    )


def structure_p_value(candidate: str, encoding: Encoding) -> float:
    """Return the probability that a structured string of the same length looks at least this random."""
    log_p_values = [
        _log_upper_tail(chi_squared_to_z_score(*result))
        for result in run_randomness_tests(candidate, encoding).values()
    ]
    z_score = chi_squared_to_z_score(-2 * sum(log_p_values), 2 * len(log_p_values))
    return math.exp(
        _log_upper_tail(MIN_EFFECT_SIZE * math.sqrt(len(candidate)) - z_score)
    )


def benjamini_hochberg(
    p_values: Sequence[float], false_discovery_rate: float
) -> list[bool]:
    """Return whether each p-value is significant under the Benjamini-Hochberg (1995) step-up procedure."""
    ranked = enumerate(sorted(p_values), 1)
    threshold = max(
        (p for rank, p in ranked if p <= false_discovery_rate * rank / len(p_values)),
        default=-1.0,
    )
    return [p <= threshold for p in p_values]
