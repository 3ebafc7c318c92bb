"""A plain version of conversation repair: one shortest-path search over (turn, state), strings kept whole."""

import hashlib
from functools import cache

BLANKS = " \t\n\x0b\x0c\r"


def repair(turns):
    """Counts, cost, audit and digest for one conversation of (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(BLANKS)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(at, last):
        """Least (cost, audit, roles) from turn ``at`` on, after a turn of initial ``last``; insertions cost, so they end."""
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        return min(ways + list(consume(at, last, 0)))

    def consume(at, last, inserted):
        if at < len(rows):
            fault, initial = faults[at], rows[at][1][:1]
            cost, audit, out = best(at + 1, last)
            yield cost + 4, "D" + audit, (None, *out)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                for new in follows[last]:
                    cost, audit, out = best(at + 1, new)
                    if new == initial:
                        yield cost + extra, "K" + audit, (rows[at][1], *out)
                    if new != "s":
                        yield cost + extra + 3, "R" + audit, ({"u": "user", "a": "assistant"}[new], *out)
        elif last in ("", "a"):
            yield 0, "", ()
        if inserted < 3:
            for new in follows[last]:
                if new != "s":
                    for cost, audit, out in consume(at, new, inserted + 1):
                        yield cost + 3, "I" + audit, ("+" + {"u": "user", "a": "assistant"}[new], *out)
    cost, audit, out = best(0, "")
    texts, lines = iter(rows), []
    for role in out:
        if role and role[0] == "+":
            lines.append(role[1:] + ":")
        else:
            text = next(texts)[2]
            lines += [f"{role}:{text}"] if role else []
    numbers = {t for t, _, _ in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
