"""Plain versions of what the operators compute, one text at a time, for comparison."""

import hashlib
import re
from collections import Counter

import xxhash

SPACE = r"[\x20\x09-\x0D]+"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def listing(found, kinds):
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted((s, kinds.index(k), e, k) for k, s, e in found))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(text):
    text, out = text or "", []
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    keys = re.compile(assign.replace("(?:password|passwd|secret|token|api_?key)", "(?i:password|passwd|secret|token|api_?key)"))
    out += [("assign", *m.span()) for m in keys.finditer(text) if len(m[1]) >= 6]
    out += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return out


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal(text):
    text, out = text or "", []
    out += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        if 14 <= len(number) <= 19 and luhn(number):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def simhash(text):
    parts = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def quality(text):
    text, parts = text or "", words(text)
    windows = Counter(tuple(parts[i:i + 8]) for i in range(len(parts) - 7))
    covered = {j for i in range(len(parts) - 7) if windows[tuple(parts[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    return (len(parts), sum(map(len, parts)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
