"""Plain versions of the operators for small inputs, and the odd rows that the tests share."""

import hashlib
import re
from collections import Counter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

#: Texts made up for the tests: missing, empty, blank, repeated, very long, without words or with marks only.
ODD_TEXTS = [None, "", " \n\t", "one", "one two three four", "A b C d e f", "a B c d e f", "!!! ###", "x " * 30_000, "y" * 50_000, "é ü 日本語 🎉", "a\n\na\nb b b b b b"]


def odd_documents(spark):
    rows = [(i, text, None, "s", 1) for i, text in enumerate(ODD_TEXTS)]
    rows += [(5, ODD_TEXTS[5], "en", None, None), (None, "one two three four five six", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row bigint")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, size=5):
    found = words((text or "").translate(LOWER))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components(texts):
    """The smallest linked id of each id: five words, 75 %."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in texts}


def rule_counts(text):
    text = text or ""
    found = words(text)
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    repeated = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if words(line))
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(repeated)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, "email", m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
    return *(sum(f[2] == k for f in found) for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest()
