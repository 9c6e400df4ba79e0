import random
import re

import pytest
from basketlens.llm import near_duplicates as module
from basketlens.llm.components import components
from basketlens.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def brute_force(rows):
    sets, root = [shingles(text) for _, text in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    for i, j in {(i, j) for group in holders.values() for i in group for j in group if i < j}:
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(top(i), []).append(doc)
    return {(doc, len(sets[i]), min(groups[top(i)])) for i, (doc, _) in enumerate(rows)}


@pytest.mark.parametrize("block", [1000, 20])
def test_against_all_pairs(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(4)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    base = [f"w{i}" for i in range(200)]  # one family of copies with made-up edits, some far apart
    for i in range(250):
        copy = [f"x{rng.random()}" if rng.random() < 0.012 * (1 + i % 3) else word for word in base]
        rows.append((10_000 + i, " ".join(copy)))
    rows += [(20_000, None), (20_001, ""), (20_002, " \n"), (20_003, "one two"), (20_004, "ONE  two"), (20_005, "one two three"), (20_006, "é é é é é é é")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, rep string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (2, text.upper()), (None, text), (5, None)], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(docs).select("doc_id", "component_id").collect())) == sorted(
        f"Row(doc_id={a}, component_id={b})" for a, b in [(3, 2), (3, 2), (2, 2), (None, None), (5, 5)])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 100), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 61)] + [(100, 90)]
