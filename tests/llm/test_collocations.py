import random
import re
from collections import Counter, defaultdict

import pytest
from basketlens.llm import collocations
from basketlens.llm.collocations import document_collocations, mine_collocations


def by_hand(rows, least=100, percent=100, top=2000):
    """Every phrase counted in plain dictionaries."""
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        absorbed = {q[i:j] for q, f in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                    if j - i < len(q) and 100 * f >= percent * seen[q[i:j]]}
        scored = []
        for phrase, a in phrases.items():
            if phrase not in absorbed:
                score, _, left, right = min((1000 * a * totals[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                            for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, text.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows():
    """Made-up texts with set phrases, a word that is a third of all words, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["The"] * 15 + ["in the end of", "New York City", "é😀 ü", "a b a b a b"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "\t", "  ", ". ", ",", "\n", "\r\x0b"])
                                                     for _ in range(draw.randrange(60)))) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("en", " .,\n"), ("fr", "la " * 3000), ("und", "w1 w2 " * 40)] + [("en", "one passage that many texts share")] * 50


@pytest.mark.parametrize("group, chunk, options", [
    (2_000_000, 2_000_000, {"least": 10}), (100, 500, {"least": 10}), (30, 200, {"least": 5, "percent": 60, "top": 40})])
def test_against_plain_counts(spark, monkeypatch, group, chunk, options):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    settings = {"absorbed_percent" if k == "percent" else k: v for k, v in options.items()}
    found = sorted(map(tuple, mine_collocations(docs, **settings).collect()))
    assert found == by_hand(rows, **options)
    assert len(found) > 100


def test_whole_documents_and_empty_table(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, document_collocations(spark, small_dir).collect())) == by_hand(rows)
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
