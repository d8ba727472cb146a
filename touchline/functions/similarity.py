"""Token-set name similarity and the blocking keys that make its joins exact.

The score compares two names as sets of whitespace tokens:

* ``I`` is the sorted shared tokens joined by single spaces, ``A`` and ``B``
  are ``I`` followed by each side's remaining sorted tokens;
* ``r(x, y) = 200 * LCS(x, y) / (len(x) + len(y))`` with ``LCS`` the longest
  common subsequence;
* the score is ``max(r(I, A), r(I, B), r(A, B))``, 0 when either set is empty.

Profile ``processed`` first drops code points 128-255, lower-cases and turns
non-alphanumerics into spaces, and rounds the score half to even; profile
``raw`` uses the text as given and keeps the exact value.

Comparing every pair of names is quadratic, so joins never do that. Instead
each name emits *index* and *probe* keys; two names can only reach the
threshold if an index key of one equals a probe key of the other. The keys
cover the three terms of the score:

* ``r(I, A) >= t`` depends only on ``I`` and ``A``'s length, so ``A`` indexes
  every token subset ``S`` of itself that already reaches ``t`` and the
  partner probes all its subsets (prefix-style filter on shared tokens);
* ``r(A, B) >= t`` with shared tokens ``S`` equals an indel-distance bound on
  the remaining tokens, which the partition (pigeonhole) filter turns into
  equi-join keys: the shorter rest is cut into ``d + 1`` segments and at least
  one must appear unchanged, within ``d`` positions, in the longer rest.

Both filters are exact: every pair scoring at least the threshold shares a
key. Their keys grow fast with the number of tokens and with falling
thresholds, where :func:`letter_keys` serve instead. The functions here are small per-row helpers; the joins, deduplication
and ranking run in Spark (see ``touchline.operators.matching``).
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

PROCESSED = "processed"
RAW = "raw"


def preprocess(text: str) -> str:
    """Processed-profile normalisation: drop U+0080..U+00FF, lower-case,
    replace non-alphanumerics with spaces and trim."""
    kept = "".join(ch for ch in text if not (128 <= ord(ch) <= 255)).lower()
    return "".join(ch if ch.isalnum() else " " for ch in kept).strip()


def prepare(text, profile: str):
    """The text a profile scores: processed or as given."""
    if text is None:
        return None
    return preprocess(text) if profile == PROCESSED else text


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, Hyyro 2004)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(x, y) / total


def token_set_score(a, b, profile: str = RAW):
    """Token-set score of two names under a profile; ``None`` for null input."""
    if a is None or b is None:
        return None
    a = prepare(a, profile)
    b = prepare(b, profile)
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    common = " ".join(sorted(ta & tb))
    rest_a = " ".join(sorted(ta - tb))
    rest_b = " ".join(sorted(tb - ta))
    full_a = (common + " " + rest_a).strip()
    full_b = (common + " " + rest_b).strip()
    score = max(_ratio(common, full_a), _ratio(common, full_b), _ratio(full_a, full_b))
    if profile == PROCESSED:
        return float(round(score))
    return score


def effective_threshold(threshold: float, profile: str) -> float:
    """Smallest unrounded score that can still pass ``threshold``.

    Rounding half to even lets ``t - 0.5`` pass for even ``t``; using it for
    every ``t`` only adds candidates, which the exact score then removes.
    """
    return threshold - 0.5 if profile == PROCESSED else float(threshold)


def _segments(n: int, parts: int):
    """Even partition of ``n`` characters into ``parts`` segments."""
    base, extra = divmod(n, parts)
    out, start = [], 0
    for i in range(parts):
        length = base + (1 if i >= parts - extra else 0)
        out.append((start, length))
        start += length
    return out


def _max_partner_length(length: int, t: float) -> int:
    # 200 * min / (n + m) >= t  bounds the longer side
    if t <= 0:
        return 10 ** 6
    return math.floor(length * (200.0 - t) / t + 1e-9)


def _min_partner_length(length: int, t: float) -> int:
    return math.ceil(length * t / (200.0 - t) - 1e-9)


def _edit_budget(full_len: int, t: float) -> int:
    # d(rest_a, rest_b) <= (1 - t/100) * (|A| + |B|), |B| at most the partner bound
    return math.floor((1.0 - t / 100.0) * (full_len + _max_partner_length(full_len, t)) + 1e-9)


def _context_len(shared: str, rest_len: int) -> int:
    return rest_len + (len(shared) + 1 if shared else 0)


# Each token more gives a name about four times as many blocking keys.
MAX_TOKENS = 5


def token_count(name, profile: str) -> int:
    """Distinct tokens of a name under a profile (0 for null)."""
    if name is None:
        return 0
    return len(set(prepare(name, profile).split()))


def blocking_keys(name, threshold: float, profile: str, role: str,
                  max_tokens: int = MAX_TOKENS):
    """Join keys of one name; ``role`` is ``index`` or ``probe``.

    Two names that reach the threshold share a key, unless one has more than
    ``max_tokens`` distinct tokens: such a name would need too many subsets
    and has no keys here.
    """
    if name is None:
        return []
    text = prepare(name, profile)
    tokens = sorted(set(text.split()))
    if not tokens:
        return []
    t = effective_threshold(threshold, profile)
    full_len = len(" ".join(tokens))
    keys: list[str] = []
    if len(tokens) > max_tokens:
        return keys
    subsets = [c for k in range(len(tokens) + 1) for c in combinations(tokens, k)]
    for subset in subsets:
        shared = " ".join(subset)
        rest = " ".join(tok for tok in tokens if tok not in subset)
        if subset:
            # r(I, A) reaches t once the shared part is long enough
            covers = not rest or 200.0 * len(shared) / (len(shared) + full_len) >= t - 1e-9
            if role == "probe" or covers:
                keys.append("C\x1f" + shared)
        if not rest:
            continue
        if role == "index":
            n = len(rest)
            d = _edit_budget(full_len, t)
            if n <= d:
                keys.append("W\x1f%s\x1f%d" % (shared, n))
                continue
            for i, (start, length) in enumerate(_segments(n, d + 1)):
                keys.append("E\x1f%s\x1f%d\x1f%d\x1f%s" % (shared, n, i, rest[start:start + length]))
        else:
            m = len(rest)
            own_full = _context_len(shared, m)
            lo_full = max(_min_partner_length(own_full, t), _context_len(shared, 1))
            for n in range(1, m + 1):
                cand_full = _context_len(shared, n)
                if cand_full < lo_full or cand_full > own_full:
                    continue
                d = _edit_budget(cand_full, t)
                if m - n > d:
                    continue
                if n <= d:
                    keys.append("W\x1f%s\x1f%d" % (shared, n))
                    continue
                for i, (start, length) in enumerate(_segments(n, d + 1)):
                    first = max(0, start - d)
                    last = min(m - length, start + d)
                    for pos in range(first, last + 1):
                        keys.append("E\x1f%s\x1f%d\x1f%d\x1f%s" % (shared, n, i, rest[pos:pos + length]))
    return sorted(set(keys))


# Letters from rare to frequent in names; others count as rarer. Any order gives the same pairs.
LETTER_ORDER = "qxjzwvkfpgbyhmcdutlsnoirea "
# Texts with more letters have keys of one letter in place of two, so that keys don't grow with the square.
WIDE = 200


def _letters(tokens: list[str]) -> list[str]:
    """The letters of the joined tokens, equal ones numbered, the rarest first."""
    found = [(-i, LETTER_ORDER.find(ch), ch) for ch, n in Counter(" ".join(tokens)).items() for i in range(n)]
    return [f"{ch}{-i}" for i, _, ch in sorted(found)]


def letter_keys(tokens: list[str], t: float) -> list[str]:
    """Keys of a name's distinct tokens, one of which it shares with every name
    for which ``r(A, B)`` reaches ``t > 0``, whatever the number of tokens.

    Such names have at least the share ``t / (200 - t)`` of either one's letters
    in common. So they share one of the rarest letters, as many as may be
    missing and one more, and with yet another one they share two of them.
    """
    letters = _letters(tokens) if tokens else []
    share = t / (200.0 - t)
    common = max(1, math.ceil(len(letters) * share - 1e-9))
    spare = len(letters) - common
    keys = letters[:spare + 1] if common < 2 or len(letters) > WIDE * share else []
    if len(letters) <= WIDE and WIDE * share > 1:
        keys = keys + [a + b for a, b in combinations(letters[:spare + 2], 2)]
    return keys
