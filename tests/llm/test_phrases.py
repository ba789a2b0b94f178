"""Phrase collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from immunolytics.llm.phrases import collocations
from tests.llm.conftest import ODD


def plain_collocations(rows, top, longest, least, within):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    result = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= within * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def test_equals_plain_counting(make_docs):
    chance = random.Random(3)
    words = ["The", "the", "of", "new", "york", "York", "city", "à", "Ébène", "x\x01y", "it's"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", "!", " ; "]
    rows = [(n, "".join(w + chance.choice(gaps) for w in chance.choices(words, weights=range(1, 12), k=chance.randrange(60))), None,
             chance.choice(["en", "fr", None])) for n in range(300)]
    rows += [(n, "New York city of light " * 9, None, "en") for n in range(300, 304)]
    for top, longest, least, within in ((2000, 4, 5, 80), (7, 4, 3, 50), (2000, 3, 4, 100), (50, 2, 2, 80)):
        found = collocations(make_docs(rows), top, longest, least, within).collect()
        assert {tuple(r) for r in found} == plain_collocations([(r[1], r[3]) for r in rows], top, longest, least, within)
        assert found


def test_odd_rows_and_extra_columns(spark, make_docs):
    docs = make_docs(ODD).selectExpr("*", "1 AS part", "'x' AS phrase", "2 AS n")
    assert {r.phrase for r in collocations(docs).collect()} == {"long word long word", "word long word long"}
    assert collocations(make_docs(ODD).filter("false")).count() == 0
