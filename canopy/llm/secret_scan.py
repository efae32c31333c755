"""Secrets in texts: known credential formats and strings that look random.

Known formats are matched by pattern.  Other long tokens are judged by the
Shannon entropy of a window that slides over them: each step adds one
character and drops one, so only two counts change.  What counts as random
depends on the characters a token is made of.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_MIN = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
SIGNS = "+/=_-"
# Character classes, tried in order, and the entropy (bits a character) from which a window is random.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z]+"), 4.0),
    (re.compile(r".*"), 3.7),
)
# A word in ordinary case; letters that fill a window are judged by their entropy.
WORD = rf"(?=[A-Za-z]{{1,{WINDOW - 1}}}(?![A-Za-z]))(?:[A-Z]?[a-z]+|[A-Z]+)"
# What paths and identifiers are made of: words, also with a short number behind, dates and other numbers, camel case.
PART = rf"(?:{WORD}[0-9]{{0,4}}|[0-9]{{1,8}}|[A-Za-z][a-z]{{2,}}(?:[A-Z][a-z]{{2,}})+)"
# Random-looking strings that are no secrets: UUIDs, such parts joined by signs, documented example keys.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    rf"[-_/+=]*{PART}([-_/+=]+{PART})*[-_/+=]*",
    r".*EXAMPLE.*",
)
FINDINGS = "doc_id bigint, findings array<struct<kind: string, start: int, end: int>>"

_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(token: str, limit: float) -> Iterator[tuple[int, int]]:
    """Spans of ``token`` covered by windows of at least ``limit`` bits a character."""
    counts = Counter(token[:WINDOW])
    total, span = sum(_PART[n] for n in counts.values()), None
    for end in range(WINDOW, len(token) + 1):
        if end > WINDOW:
            for char, step in ((token[end - WINDOW - 1], -1), (token[end - 1], 1)):
                total -= _PART[counts[char]]
                counts[char] += step
                total += _PART[counts[char]]
        if math.log2(WINDOW) - total / WINDOW >= limit:
            if span and end - WINDOW <= span[1]:
                span = span[0], end
            else:
                if span:
                    yield span
                span = end - WINDOW, end
    if span:
        yield span


def blanked(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """``text`` with spaces in place of ``spans``, which may overlap."""
    parts, at = [], 0
    for start, end in sorted(spans):
        if end > at:
            start = max(start, at)
            parts += [text[at:start], " " * (end - start)]
            at = end
    return "".join(parts) + text[at:]


def find_in_text(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, in characters, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    rest = blanked(text, [(s, e) for _, s, e in found]) if found else text
    for m in CANDIDATE.finditer(rest):
        token, at = m[0], m.start()
        # What a known finding was joined to is judged as it would be alone, without the joining signs.
        word = token.lstrip(SIGNS) if rest[at - 1 : at] != text[at - 1 : at] else token
        word = word.rstrip(SIGNS) if rest[m.end() : m.end() + 1] != text[m.end() : m.end() + 1] else word
        if any(a.fullmatch(word) for a in allowed):
            continue
        limit = next(limit for members, limit in CLASSES if members.fullmatch(word))
        found += [("entropy", at + s, at + e) for s, e in random_spans(token, limit)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Findings in every whole text of ``docs`` (doc_id, text), one row per row.

    ``assign``, ``access`` and ``hex`` are known formats and always reported.
    ``entropy`` marks random-looking strings outside them, also in what is left
    of a token that holds one, unless the whole token or rest fits one of the
    ``allowed`` patterns.  A null or empty text has no findings.
    Rows that repeat a doc_id, or have none, are searched each.
    """

    @F.pandas_udf(FINDINGS.split(" ", 3)[3])
    def find(texts: pd.Series) -> pd.Series:
        patterns = [re.compile(a, re.DOTALL) for a in allowed]
        return pd.Series([[dict(zip(("kind", "start", "end"), f)) for f in find_in_text(t or "", patterns)] for t in texts], dtype=object)

    return docs.select("doc_id", find("text").alias("findings"))
