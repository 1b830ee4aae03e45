"""Source divergence against a plain calculation with Python's whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from cairn.llm import source_divergence as divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple]) -> set[tuple]:
    in_documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        in_documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang, documents in in_documents.items():
        kept = [term for term, n in documents.items() if n >= 3]
        sources = [source for own, source in counts if own == lang]

        def shares(own: Counter) -> dict:
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = shares(counts[lang, source])
            pairs = [(other, sum((p[t] - q[t])**2 // q[t] for t in kept)) for other in sources
                     if other != source for q in [shares(counts[lang, other])]]
            terms = [(t, (p[t] - whole[t])**2 // whole[t]) for t in kept
                     if counts[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items)
                        if part == "pair" or k < 200}
    return out


def test_equals_a_plain_calculation(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "PART_SOURCES", 2)
    rng = np.random.default_rng(5)
    # Made-up texts: random words with accents, capitals and digits between them.
    vocabulary = [f"{a}{b}" for a in ("Ab", "ça", "zu", "DE", "漢") for b in "abcdefghijklmno"]
    rows = [(" 7,".join(rng.choice(vocabulary, rng.integers(0, 60))), str(rng.choice(["en", "fr"])),
             f"s{rng.integers(0, 5)}") for _ in range(80)]
    rows += [(None, "en", "empty"), ("", "xx", None), ("Ab ab aB", None, "s1"), rows[0], rows[0]]
    documents = spark.createDataFrame(rows, "text string, lang string, source string") \
        .selectExpr("*", "1 AS n", "'x' AS term")
    got = [tuple(row) for row in divergence.source_divergence(spark, documents).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(spark, documents).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts, total = np.array([0, 1, 9_999_999_999, 5_000_000_000_000]), 6_000_000_000_000
    assert divergence._shares(counts, total).tolist() == [1 + 10**9 * (int(n) + 1) // total for n in counts]
