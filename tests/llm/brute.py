"""Plain Python statements of what the queries return, for tables that fit into memory."""

import collections
import hashlib
import re
import zlib

import numpy as np

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def by_id(rows, key="doc_id"):
    """Rows as sorted tuples, so that tables with repeated ids can be compared."""
    return sorted((tuple(r) for r in rows), key=repr)


def ledger(docs):
    """(id, words, their characters, symbols, repeated lines, words in repeated 3-word windows)."""
    out = []
    for d in docs:
        text, w = d["text"] or "", words(d["text"])
        seen, again = set(), 0
        for line in text.split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        out.append((d["doc_id"], len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), again, len(covered)))
    return out


def unshared_lines(docs):
    """(id, lines, dropped lines, SHA-256 of what is left)."""
    def key(line):
        return line.strip(SPACES).translate(LOWER)

    holders = collections.defaultdict(set)
    rank = lambda i: (i is not None, i or 0)
    for d in docs:
        for line in (d["text"] or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(d["doc_id"])
    out = []
    for d in docs:
        lines = (d["text"] or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)], key=rank) == d["doc_id"]]
        out.append((d["doc_id"], len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


class Groups(dict):
    """Disjoint sets."""

    def find(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        self[self.find(a)] = self.find(b)


def near_duplicates(docs, n=3, percent=90):
    """(id, shingles, smallest id of the group); every pair is compared that shares a shingle."""
    sets = []
    for d in docs:
        w = [x.translate(LOWER) for x in words(d["text"])]
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    holders = collections.defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            holders[g].append(i)
    groups = Groups()
    for i, s in enumerate(sets):
        for j, shared in collections.Counter(j for g in s for j in holders[g] if j < i).items():
            if 100 * shared >= percent * (len(s) + len(sets[j]) - shared):
                groups.join(i, j)
    least = {}
    for i, d in enumerate(docs):
        least[groups.find(i)] = min(least.get(groups.find(i), d["doc_id"]), d["doc_id"])
    return [(d["doc_id"], len(s), least[groups.find(i)]) for i, (d, s) in enumerate(zip(docs, sets))]


def similar_vectors(rows, cosine=0.9):
    """(id, links, smallest id of the group, whether it is that one)."""
    usable = [i for i, r in enumerate(rows) if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"]) and any(r["embedding"])]
    m = np.array([rows[i]["embedding"] for i in usable], float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    groups, links = Groups(), collections.Counter()
    for a, b in zip(*np.nonzero(m @ m.T >= cosine)):
        if a != b:
            links[usable[a]] += 1
            groups.join(usable[a], usable[b])
    least = {}
    for i, r in enumerate(rows):
        least[groups.find(i)] = min(least.get(groups.find(i), r["vec_id"]), r["vec_id"])
    return [(r["vec_id"], links[i], least[groups.find(i)], least[groups.find(i)] == r["vec_id"]) for i, r in enumerate(rows)]


def tokens(docs, tokenizer, end=2):
    """Ids of each document as an array, its own end id included."""
    return [np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, end], "<u4") for d in docs]


def crc(ids):
    return zlib.crc32(ids.tobytes())


def url_rule(url, rules):
    """(host, path, longest rule or None, verdict)."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(LOWER)
    fit = [(h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fit, key=lambda r: len(r[0]), default=(None, "allow"))
    return host, path, rule, verdict


def base_spans(text):
    """Personal data by the strict patterns, as (kind, start, end)."""
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(n):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0

    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (p, ok) in tests.items() for m in re.finditer(p, text) if ok(m)]
