"""Repeated lines and passages against plain comparisons."""

from __future__ import annotations

import random

from cairn.llm.repeated_lines import remove_repeated_lines
from cairn.llm.repeated_passages import repeated_passages
from corpus_pipeline import fresh_lines
from tests.llm.conftest import COLUMNS, sentence


def one_edit(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_lines_within_one_edit_of_an_earlier_one_go(spark):
    rng, rows = random.Random(2), []
    base = [sentence(rng, n) for n in (2, 5, 6, 9, 14, 30)]
    for k in range(60):
        lines = []
        for line in rng.choices(base, k=3) + [sentence(rng, 8)]:
            words = line.split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + rng.choice([0, 1])] = rng.choice([[], [sentence(rng, 1)]])
                words = words or ["x"]
            lines.append(" ".join(words))
        rows.append((k, "\n".join(lines), "en", "a", 1))
    earlier, expected = [], {}
    for k, text, *_ in rows:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if not any(words == x or min(len(words), len(x)) >= 5 and one_edit(words, x) for x in earlier):
                kept.append(line)
            earlier.append(words)
        expected[k] = "\n".join(kept)
    found = remove_repeated_lines(spark, spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_short_lines_and_lines_without_spaces_go_when_repeated(spark):
    rows = [(1, "All rights reserved.\n\n床前明月光\nfirst", "en", "a", 1),
            (2, "All rights reserved.\n\n床前明月光\nAll rights kept.", "en", "a", 1)]
    found = remove_repeated_lines(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in found} == {1: (rows[0][1], 0), 2: ("\nAll rights kept.", 2)}


def test_documents_with_a_short_line_of_their_own_stay(spark):
    shared = "one line that both of them have"
    rows = [(1, shared, "en", "a", 31), (2, f"{shared}\nA short one.", "en", "a", 44), (3, f"{shared}\n \t", "en", "a", 34)]
    found = fresh_lines(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in found} == {1: (shared, 31), 2: ("A short one.", 12)}


def test_lines_of_odd_rows(spark, odd_documents, odd_rows, no_documents):
    clash = odd_documents.withColumnRenamed("n_chars", "lines_removed")
    found = remove_repeated_lines(spark, clash).collect()
    assert len(found) == len(odd_rows)
    texts = {r.doc_id: r.text for r in found}
    assert all(texts[r[0]] == r[1] for r in odd_rows if not (r[1] or "").strip())
    assert remove_repeated_lines(spark, no_documents).count() == 0


def test_passages_of_fifty_words_are_found_and_others_left(spark, no_documents):
    rng = random.Random(8)
    shared = {n: sentence(rng, n) for n in (45, 50, 51, 60, 200)}
    rows, where = [], {}
    for k in range(40):
        n = rng.choice([None, *shared])
        where[k] = n
        middle = f" {shared[n].upper() if k % 2 else shared[n]}\n" if n else " "
        rows.append((k, sentence(rng, rng.randint(0, 90)) + middle + sentence(rng, 30), "en", "a", 1))
    rows += [(100, None, "en", "a", 0), (101, "", "en", "a", 0), (None, rows[0][1], "en", "a", 0)]
    found = repeated_passages(spark, spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert {x for r in found for x in (r.doc_id, r.other_id)} == {k for k, n in where.items() if n and n >= 50}
    words = {r[0]: (r[1] or "").lower().split() for r in rows}
    for r in found:
        assert (words[r.doc_id][r.start:r.start + r.n_words]
                == words[r.other_id][r.other_start:r.other_start + r.n_words])
        assert 50 <= r.n_words <= where[r.doc_id]
    assert repeated_passages(spark, no_documents).count() == 0


def test_passages_between_others_that_begin_alike(spark):
    """Pairs share 55 words, and other documents hold only the last 47 of them."""
    rng, rows = random.Random(3), []
    for pair in range(30):
        passage = sentence(rng, 55).split()
        for k in range(2 + 10):
            part = passage if k < 2 else passage[-47:]
            rows.append((pair * 100 + k, " ".join([sentence(rng, 20), *part, sentence(rng, 20)]), "en", "a", 1))
    rng.shuffle(rows)
    found = repeated_passages(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert {x for r in found for x in (r.doc_id, r.other_id)} == {p * 100 + k for p in range(30) for k in (0, 1)}
    assert all(50 <= r.n_words <= 55 for r in found)  # a passage may come in overlapping pieces


def test_a_text_of_very_many_equal_lines(spark):
    text = "\n".join(["one line that comes again and again"] * 200_000 + ["and a last one of its own"])
    found = remove_repeated_lines(spark, spark.createDataFrame([(1, text, "en", "a", 1)], COLUMNS)).first()
    assert found.text.split("\n") == ["one line that comes again and again", "and a last one of its own"]
    assert found.lines_removed == 199_999
