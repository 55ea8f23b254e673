"""Find credentials in texts: known credential shapes, and strings too random to be prose.

Known shapes are assignments to a credential name, cloud access keys and long
hexadecimal runs. Beyond those, candidate strings are scanned with a sliding
window whose Shannon entropy is kept up to date from character counts as the
window moves by one character. What counts as random depends on the characters
a string uses: hexadecimal digits can reach at most 4 bits, mixed letters and
digits about 6, so each character class has its own threshold. Strings of only
digits or only letters of one case never count.

Addresses, file paths and identifiers are as varied as keys, but made of words.
Candidates are therefore cut at their separators, and parts that read as words
or plain numbers are left out from both ends. An allow-list suppresses
well-known harmless strings, though not what they are joined to.

A null text is treated as empty and has no spans. Repeated rows are scanned
each on their own. Offsets count code points and ends are exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
CREDENTIAL_NAMES = ("passw", "secret", "token", "api")

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Least entropy in bits per character of a window, by the characters its candidate uses.
THRESHOLDS = {"hex": 3.0, "single_case": 3.5, "mixed": 3.7}

#: Random-looking strings that are no secrets: alphabets, counters and documented example keys.
ALLOWED = (
    r"(?i:abcdefghijklmnop(?:qrstuvwxyz)?)",
    r"0123456789",
    r"[A-Za-z0-9+/]+EXAMPLE(?:KEY)?",
)

PART = re.compile(r"[^/_=+-]+")
#: Letters that identifiers join into one string, word by word, and runs of digits.
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Words have a vowel and no long run of consonants.
SPOKEN = re.compile(r"(?i)(?=.*[aeiouy])(?!.*[^aeiouy]{4})[a-z]{3,}")
#: Least mean length of the words in a readable part, and the least share of its letters in spoken words.
WORD_LENGTH, SPOKEN_SHARE = 3.0, 0.75

_HEX_ONLY = re.compile(r"[0-9a-f-]+|[0-9A-F-]+")
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def character_class(candidate: str) -> str | None:
    """The class that sets a candidate's threshold; None for strings that are never secrets."""
    if not any(c.isdigit() for c in candidate):
        return None
    letters = [c for c in candidate if c.isalpha()]
    if not letters:
        return None
    if _HEX_ONLY.fullmatch(candidate):
        return "hex"
    upper = sum(c.isupper() for c in letters)
    return "mixed" if 0 < upper < len(letters) else "single_case"


def random_stretch(candidate: str, threshold: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First start and last end of the windows whose entropy reaches ``threshold``; None if there are none."""
    terms = _TERMS if window == WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = Counter(candidate[:window])
    total = sum(terms[n] for n in counts.values())
    # Entropy is log2(window) - total / window, so it reaches the threshold when total is small enough.
    most = (math.log2(window) - threshold) * window + 1e-9
    first = last = 0 if total <= most else None
    for start in range(1, len(candidate) - window + 1):
        gone, come = candidate[start - 1], candidate[start + window - 1]
        if gone != come:
            total += terms[counts[gone] - 1] - terms[counts[gone]] + terms[counts[come] + 1] - terms[counts[come]]
            counts[gone] -= 1
            counts[come] += 1
        if total <= most:
            first = start if first is None else first
            last = start
    return None if first is None else (first, last + window)


def is_readable(part: str) -> bool:
    """Whether a part between separators is a number, a short name, or made of words as identifiers are."""
    words = WORD.findall(part)
    if len(words) == 1 and (len(part) <= 4 or part.isdigit()):
        return True
    letters = sum(len(w) for w in words if not w[0].isdigit())
    spoken = sum(len(w) for w in words if SPOKEN.fullmatch(w))
    return len(part) >= WORD_LENGTH * len(words) and spoken >= SPOKEN_SHARE * letters or (
        len(words) == 2 and words[1].isdigit() and len(words[1]) <= 4 and SPOKEN.fullmatch(words[0]) is not None
    )


def without_words(candidate: str) -> tuple[int, int]:
    """Start and end of what is left of ``candidate`` without readable parts at its ends; equal if it is all words."""
    parts = [(m.start(), m.end(), is_readable(m[0])) for m in PART.finditer(candidate)]
    odd = [i for i, (_, _, readable) in enumerate(parts) if not readable]
    if not odd:
        return 0, 0
    first, last = odd[0], odd[-1]
    start = parts[first][0] if first else 0
    end = parts[last][1] if last + 1 < len(parts) else len(candidate)
    words = sum(e - s for s, e, readable in parts[first:last + 1] if readable)
    return (start, end) if 2 * words < end - start else (0, 0)


def _pieces(candidate: str, allowed: re.Pattern) -> Iterator[tuple[int, int]]:
    """The parts of ``candidate`` around allowed strings, without words at their ends, that can fill a window."""
    at = 0
    for start, end in [*(m.span() for m in allowed.finditer(candidate) if m[0]), (len(candidate),) * 2]:
        first, last = without_words(candidate[at:start])
        if last - first >= WINDOW:
            yield at + first, at + last
        at = end


def find_secrets(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, end, kind index)`` of every secret, in order.

    Random strings are looked for in what the known shapes leave of the text, so
    one that is joined to a known secret is found as if it stood alone.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in CREDENTIAL_NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text)]
    at = 0
    for known_start, known_end, _ in [*sorted(found), (len(text), len(text), 0)]:
        for m in CANDIDATE.finditer(text, at, max(at, known_start)):
            for start, end in _pieces(m[0], allowed):
                kind = character_class(m[0][start:end])
                stretch = kind and random_stretch(m[0][start:end], THRESHOLDS[kind])
                if stretch:
                    found.append((m.start() + start + stretch[0], m.start() + start + stretch[1], 3))
        at = max(at, known_end)
    return sorted(found, key=lambda x: (x[0], x[2]))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with a struct column ``secrets``: ``n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists every secret as ``kind:start:end`` by start; ``base_sha256``
    is the digest of the same list without the ``entropy`` kind. An existing
    column called ``secrets`` is replaced; all others are kept.
    """
    harmless = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        pattern = re.compile(harmless)
        rows = []
        for value in texts:
            spans = find_secrets(value, pattern)
            known = [s for s in spans if s[2] < 3]
            counts = [sum(s[2] == k for s in known) for k in range(3)]
            rows.append((*counts, hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.withColumn("secrets", scan(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]",
                   allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets become one mark.

    No document is removed, and texts without secrets (null ones too) stay as they are.
    """
    harmless = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        pattern = re.compile(harmless)
        out = []
        for value in texts:
            parts, at = [], 0
            for start, end, _ in find_secrets(value, pattern):
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            out.append("".join(parts) + value[at:] if parts else value)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, redact(F.col(text)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every stored document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scan_secrets(docs).select("doc_id", "secrets.*")
