"""Brute-force reference implementations used to verify the operators."""

import unicodedata
from collections import Counter
from collections.abc import Hashable, Iterable

SOUNDEX_CODES = dict(zip("abcdefghijklmnopqrstuvwxyz", "01230120022455012623010202"))
TRANSLITERATIONS = {
    "ß": "ss",
    "ð": "d",
    "æ": "ae",
    "ø": "o",
    "þ": "th",
    "œ": "oe",
    "ƒ": "f",
    "ł": "l",
}
PUNCTUATION = "<>:´,’./'\";(){}!@#$%^&+*\\-‐–"


def name_keys(name: str | None) -> tuple[str | None, str | None]:
    decomposed = unicodedata.normalize("NFD", (name or "").lower())
    normalized = "".join(
        TRANSLITERATIONS.get(c, c)
        for c in decomposed
        if c not in PUNCTUATION and not "̀" <= c <= "ͯ"
    )
    words = [word for word in normalized.split(" ") if word]
    if not words:
        return None, None
    return "".join(words), words[0] if len(words) == 1 else words[0][0] + words[-1]


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def jaro_winkler(a: str, b: str) -> float:
    if a == b:
        return 1.0
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    matches: list[int] = []
    for i, char in enumerate(a):
        matches += [
            j
            for j in range(len(b))
            if abs(i - j) <= match_window and b[j] == char and j not in matches
        ][:1]
    if not matches:
        return 0.0
    transpositions = sum(b[j] != b[k] for j, k in zip(matches, sorted(matches))) // 2
    jaro = (
        len(matches) / len(a)
        + len(matches) / len(b)
        + 1
        - transpositions / len(matches)
    ) / 3
    prefix_length = sum(a[:n] == b[:n] for n in range(1, 5))
    return jaro + prefix_length * 0.1 * (1 - jaro) if round(jaro, 9) > 0.7 else jaro


def soundex(key: str) -> str:
    if key[0] not in SOUNDEX_CODES:
        return key
    digits = [
        SOUNDEX_CODES.get(c, "0")
        for c in key[0] + key[1:].replace("h", "").replace("w", "")
    ]
    code_digits = [
        digit
        for previous, digit in zip(digits, digits[1:])
        if digit not in ("0", previous)
    ]
    return (key[0] + "".join(code_digits) + "000")[:4]


def clusters(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def b_cubed_f1(assignments: list[tuple]) -> float:
    """Compute the B-cubed F1 score from (cluster, true label) pairs."""
    pair_counts = Counter(assignments)
    precision, recall = (
        sum(pair_counts[pair] / sizes[pair[axis]] for pair in assignments)
        / len(assignments)
        for axis, sizes in enumerate(map(Counter, zip(*assignments)))
    )
    return 2 * precision * recall / (precision + recall)


def area_under_roc(labeled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in labeled_scores if label == target]
        for target in (True, False)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
