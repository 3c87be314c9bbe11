"""Statistical tests of the null hypothesis that a token was drawn uniformly at random from an encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# Alphabets commonly used to encode keys, in ascending order of size.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
_CHAR_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")
_CHAR_TO_CLASS = {
    symbol: char_class
    for char_class, symbols in enumerate(_CHAR_CLASSES)
    for symbol in symbols
}


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet covering the token, or None if it is all digits or none matches.

    Single-case alphabets are only considered for tokens that contain a digit. Ordinary words are therefore
    tested against base62, where using a single case is evidence against randomness.
    """
    symbols = set(token)
    if symbols <= set(digits):
        return None
    min_alphabet_size = len(_BASE62) if symbols.isdisjoint(digits) else 0
    candidates = (
        name
        for name, alphabet in ALPHABETS.items()
        if len(alphabet) >= min_alphabet_size and symbols <= set(alphabet)
    )
    return next(candidates, None)


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the p-values of all tests using Fisher's method. A small value indicates a non-random token."""
    char_classes = [_CHAR_TO_CLASS[symbol] for symbol in token]
    class_probs = {
        char_class: count / len(alphabet)
        for char_class, count in Counter(map(_CHAR_TO_CLASS.get, alphabet)).items()
    }
    p_values = [
        symbol_uniformity_p_value(token, len(alphabet)),
        char_class_p_value(char_classes, class_probs),
        runs(char_classes),
        serial_correlation_p_value(
            [alphabet.index(symbol) for symbol in token], len(alphabet)
        ),
    ]
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def symbol_uniformity_p_value(token: str, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all `alphabet_size` symbols are equally likely.

    Keys are too short for the usual asymptotic distribution. The statistic is linear in the number of equal
    character pairs, so it is compared with a chi-squared distribution matched to that count's exact moments.
    """
    num_pairs = math.comb(len(token), 2)
    match_prob = 1 / alphabet_size
    variance = num_pairs * match_prob * (1 - match_prob)
    third_moment = variance * (1 - 2 * match_prob) + 6 * math.comb(
        len(token), 3
    ) * match_prob**2 * (1 - match_prob)
    dof = 8 * variance**3 / third_moment**2
    excess_matches = (
        sum(math.comb(count, 2) for count in Counter(token).values())
        - num_pairs * match_prob
    )
    return chi_squared_tail(dof + excess_matches * math.sqrt(2 * dof / variance), dof)


def char_class_p_value(
    char_classes: Sequence[int], class_probs: dict[int, float]
) -> float:
    """Return the G-test p-value for digit, uppercase, lowercase and punctuation frequencies against `class_probs`."""
    statistic = 2 * sum(
        count * math.log(count / (len(char_classes) * class_probs[char_class]))
        for char_class, count in Counter(char_classes).items()
    )
    return chi_squared_tail(statistic, len(class_probs) - 1)


def runs(char_classes: Sequence[int]) -> float:
    """Return the p-value of the multi-class Wald-Wolfowitz runs test, which detects clustering or alternation."""
    n = len(char_classes)
    counts = Counter(char_classes).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    num_transitions = sum(prev != curr for prev, curr in pairwise(char_classes))
    return (
        _two_sided_p_value(
            (num_transitions - (n - sum_squares / n)) / math.sqrt(variance)
        )
        if variance > 0
        else 1.0
    )


def serial_correlation_p_value(
    symbol_indices: Sequence[int], alphabet_size: int
) -> float:
    """Return the p-value of a lag-1 serial correlation test on the symbols' indices in the alphabet."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    covariance = sum(
        (prev - mean) * (curr - mean) for prev, curr in pairwise(symbol_indices)
    )
    return _two_sided_p_value(
        covariance / (variance * math.sqrt(len(symbol_indices) - 1))
    )


def chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
