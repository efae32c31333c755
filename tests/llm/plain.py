"""What each corpus operator finds, worked out text by text in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash


def fold(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def exact_groups(rows: list[tuple]) -> dict:
    """doc_id -> (largest doc_id, size) of the group with equal text."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[fold(text)].append(doc_id)
    return {d: (max(g), len(g)) for g in groups.values() for d in g}


def repeats(rows: list[tuple], length: int) -> dict:
    """doc_id -> (bytes, bytes removed, runs removed, bytes kept)."""
    texts = {d: (t or "").encode() for d, t in rows}
    starts = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[doc_id] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


def simhash(text: str | None, words: int = 3) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def near_groups(rows: list[tuple], distance: int = 3) -> dict:
    """doc_id -> (fingerprint, smallest doc_id reachable)."""
    prints = {d: simhash(t) for d, t in rows}
    least = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {d: (prints[d], least[d]) for d in prints}


def leaks(rows: list[tuple], items: list[tuple], words: int = 5, threshold: float = 0.8) -> dict:
    """(doc_id, item_id) -> share of the item's word runs found in the document."""

    def runs(text: str | None) -> set:
        found = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    items = [(i, runs(t)) for i, t in items]
    shares = {(d, i): len(r & runs(t)) / len(r) for d, t in rows for i, r in items if r}
    return {pair: share for pair, share in shares.items() if share >= threshold}


ASSIGN = re.compile(
    r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def known_secrets(text: str | None) -> list[tuple]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def joined_digest(found: list[tuple]) -> str:
    return hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e in found).encode()).hexdigest()


def targets(sizes: dict, max_repeats: int = 3) -> dict:
    """source -> words to take: weights 1, 2, 3 in turn, shared anew until no target is over its cap."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    open_, left, out = set(sizes), float(sum(sizes.values())), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= max_repeats * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: max_repeats * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def word_total(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def crc(text: str | None) -> int:
    return zlib.crc32((text or "").encode())


def vector_codes(vectors: list[tuple], parts: int, entries: int, rounds: int, scale: int) -> tuple[dict, list]:
    """vec_id -> (entries, error) for (vec_id, vector) by vec_id, and the codebooks."""
    cut = lambda v: [tuple(v[i : i + len(v) // parts]) for i in range(0, len(v), len(v) // parts)]
    rows = {i: cut([math.floor(x * scale) for x in v]) for i, v in vectors}
    books = [[row[p] for row in list(rows.values())[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda book, part: min((gap(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            got = defaultdict(list)
            for row in rows.values():
                got[nearest(book, row[p])[1]].append(row[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*got[i])) if i in got else e for i, e in enumerate(book)]
    found = {i: [nearest(book, part) for book, part in zip(books, row)] for i, row in rows.items()}
    return {i: (bytes(e for _, e in own), sum(d for d, _ in own)) for i, own in found.items()}, books


def hard_negatives(rows: list[tuple], every: int, positives: int, negatives: int, scale: int) -> set[tuple]:
    """Rows of the result for (vec_id, label, vector), each anchor compared with every row."""
    whole = {i: (label, [math.floor(x * scale) for x in v]) for i, label, v in rows}
    out = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in whole.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, own in scored if own != label and 80 * -top <= 100 * -s <= 100 * -top]
            out |= {(anchor, positive, n + 1, i, -top, -s) for n, (s, i) in enumerate(fits[:negatives])}
    return out
