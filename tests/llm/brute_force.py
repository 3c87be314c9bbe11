"""Brute-force reference implementations of the corpus operators. Inputs are lists of texts in corpus order."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from xxhash import xxh64_intdigest


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spans_of(places: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in places if position - 1 not in places)
    return list(
        zip(
            starts,
            sorted(position + 1 for position in places if position + 1 not in places),
        )
    )


def get_covered_positions(starts: Sequence[int], width: int) -> set[int]:
    """Return the positions covered by windows beginning at `starts`, which must be in ascending order."""
    ends = [
        min(start + width, next_start)
        for start, next_start in zip(starts, [*starts[1:], math.inf])
    ]
    return {
        position for start, end in zip(starts, ends) for position in range(start, end)
    }


def find_repeated_words(texts: Sequence[str | None], width: int) -> list[set[int]]:
    seen, removed_positions = set(), []
    for words in map(words_of, texts):
        windows = [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions.append(
            get_covered_positions(
                [start for start, window in enumerate(windows) if window in seen], width
            )
        )
        seen.update(windows)
    return removed_positions


def find_repeated_bytes(texts: Sequence[str | None], width: int) -> list[set[int]]:
    seen, removed_positions = set(), []
    for text in texts:
        data, starts = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                starts.append(start)
            seen.add(window)
        removed_positions.append(get_covered_positions(starts, width))
    return removed_positions


def lines_of(text: str | None) -> list[str]:
    return [
        line
        for line in (line.strip(" \t\r\v\f") for line in (text or "").split("\n"))
        if line
    ]


def find_repeated_line_runs(
    texts: Sequence[str | None], min_lines: int, min_chars: int
) -> list[list[tuple[int, int]]]:
    """Use a suffix trie to find each text's maximal line runs that also occur earlier and meet the size thresholds."""
    trie, runs = {}, []
    for lines in map(lines_of, texts):
        ends = []
        for start in range(len(lines)):
            node, end = trie, start
            for line in lines[start:]:
                end += line in node
                node = node.setdefault(line, {})
            ends.append(end)
        maximal_runs = [
            (start, end)
            for start, end in enumerate(ends)
            if start == 0 or end > ends[start - 1]
        ]
        runs.append(
            [
                (a, b)
                for a, b in maximal_runs
                if b - a >= min_lines and len("".join(lines[a:b])) >= min_chars
            ]
        )
    return runs


def fingerprint(text: str | None) -> int:
    words = words_of(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def groups(values: Sequence[int], radius: int) -> list[int]:
    """Return the lowest index in each 64-bit value's connected component, linking values within Hamming distance `radius`."""
    roots: dict[int, int] = {}
    for root in range(len(values)):
        stack = [] if root in roots else [root]
        while stack:
            value = values[stack.pop()]
            neighbours = [
                i
                for i, v in enumerate(values)
                if ((v ^ value) % 2**64).bit_count() <= radius and i not in roots
            ]
            roots.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return [roots[index] for index in range(len(values))]


def find_benchmark_matches(
    texts: Sequence[str | None], items: Sequence[tuple], width: int = 10
) -> list[tuple]:
    """Return the word count, matched word positions and matching benchmark item IDs for each text."""

    def tokenise(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenise(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index[words[start : start + width]].add(item_id)
    results = []
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for words in map(tokenise, texts):
        hit_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                hit_positions,
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return results


def compute_rule_statistics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            get_covered_positions(
                [i for i, window in enumerate(windows) if window_counts[window] > 1], 8
            )
        ),
    }


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, lower(text))
        if len(match[2]) >= 6
    ]
    secrets += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 20
    ]
    secrets += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 24
    ]
    return sorted(secrets, key=lambda secret: secret[1])


class TrigramModel:
    """N-gram and context counts. The start token is a space and the end token is an empty string."""

    def __init__(self, texts: Sequence[str | None]):
        self.ngrams = Counter(
            trigram[-n:]
            for text in texts
            for trigram in self.of(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    @staticmethod
    def of(text: str | None) -> list[tuple[str, str, str]]:
        tokens = [" ", " ", *words_of(lower(text)), ""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def estimates(
        self, text: str | None, deleted: bool
    ) -> list[tuple[tuple[int, int], list[float]]]:
        """Return each token's bucket and available probability estimates, excluding the text's own counts if `deleted`."""
        held_out = TrigramModel([text] if deleted else [])
        results = []
        for trigram in self.of(text):
            estimates = [1 / (self.vocabulary + 1)]
            bucket = (0, 0)
            for n in (1, 2, 3):
                ngram = trigram[-n:]
                if (
                    context_count := self.contexts[ngram[:-1]]
                    - held_out.contexts[ngram[:-1]]
                ):
                    estimates.append(
                        (self.ngrams[ngram] - held_out.ngrams[ngram]) / context_count
                    )
                    bucket = (n, context_count.bit_length())
            results.append((bucket, estimates))
        return results
