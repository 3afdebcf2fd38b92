"""Plain single-machine versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return WORD.findall(lower(text))


def leaks(docs, items, window=10):
    """doc rank -> (words, words hit, sorted items) for `docs` as texts and `items` as (id, text)."""
    known = defaultdict(set)
    for item, text in items:
        found = words(text)
        n = min(window, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            known[tuple(found[i : i + n])].add(str(item))
    lengths = {len(k) for k in known}
    out = []
    for text in docs:
        found, hit, ids = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if got := known.get(tuple(found[i : i + n])):
                    ids |= got
                    hit.update(range(i, i + n))
        out.append((len(found), len(hit), sorted(ids)))
    return out


def fingerprint(text, shingle=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not found:
        return 0
    size = min(shingle, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + size]).encode(), 42) for i in range(len(found) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=3):
    """Smallest reachable id for every (id, fingerprint)."""
    label = {i: i for i, _ in prints}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for k, (i, a) in enumerate(prints):
        for j, b in prints[:k]:
            if (a ^ b).bit_count() <= most:
                x, y = sorted((top(i), top(j)))
                label[y] = x
    return {i: top(i) for i, _ in prints}


def licence_places(text):
    found = words(text)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    at = []
    for phrase, label in phrases.items():
        p = phrase.split()
        at += [(i, label) for i in range(len(found)) if found[i : i + len(p)] == p]
    return len(found), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at}))


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (i % 2 + 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal(text):
    """Strict spans as "kind:start:end"."""
    text = text or ""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return [f"{k}:{a}:{b}" for k, a, b in out]


def sha(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()
