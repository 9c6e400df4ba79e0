import re

import pytest
from basketlens.llm.licenses import NAMES, ORDERED_BELOW, PHRASES, RIVALS, TEMPLATES, license_notices

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts(small_dir):
    import pyarrow.parquet as pq
    stored = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    filler = "lorem " * 300  # made-up notices among filler, some broken or with words missing
    return [*stored, None, "", "CC\nBY", "apache", "license apache license apache License",
            filler + TEMPLATES[5][1] + filler, "Redistribution and use in source or binary form with or without "
            "modification are permitted provided that the following conditions hold", "Released by MIT license É", filler + "\n" + TEMPLATES[1][1]]


def in_order(template, window):
    """Longest common subsequence."""
    if not template or not window:
        return 0
    if template[-1] == window[-1]:
        return 1 + in_order(template[:-1], window[:-1])
    return max(in_order(template[:-1], window), in_order(template, window[:-1]))


def is_notice(label, template, window):
    own, names = set(template), [w for w in template if w in NAMES.get(label, "").split()]
    held = own & set(window)
    if len(held) < 0.8 * len(own) or not set(names) <= held or set(RIVALS.get(label, "").split()) & set(window):
        return False
    if len(template) >= ORDERED_BELOW:
        return True
    cut = template.index(names[0])
    return any(in_order(template[:cut], window[:at]) + 1 + in_order(template[cut + 1:], window[at + 1:]) >= 0.8 * len(template)
               for at, word in enumerate(window) if word == names[0])


def test_against_every_window(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r.doc_id: r for r in license_notices(docs).collect()}
    templates = [(label, split(text)) for label, text in TEMPLATES]
    for i, text in enumerate(texts):
        words = split(text)
        phrases = [(label, at) for phrase, label in PHRASES.items() for at in range(len(words))
                   if words[at:at + len(phrase.split())] == phrase.split()]
        matches = set()
        for label, template in templates:
            size = len(template) + len(template) // 4
            if any(is_notice(label, template, words[start:start + size]) for start in range(max(1, len(words) - size + 1))):
                matches.add(label)
        assert rows[i].n_words == len(words)
        assert sorted((f.label, f.start) for f in rows[i].found if f.phrase) == sorted(phrases)
        assert {f.label for f in rows[i].found if not f.phrase} == matches


# Notices as they are written in practice, some with the usual line breaks, among made-up filler.
LABELS = [
    ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
    ("Licensed under CC BY-SA 4.0.", {"cc-by", "cc-by-sa"}),
    ("Released under the Apache License", {"apache"}),
    ("Released under the MIT License", {"mit"}),
    ("Licensed under the Mozilla Public License, Version 2.0", {"mpl"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
     "documentation files (the \"Software\"), to deal\nin the Software without restriction", {"mit"}),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
     "the following conditions are met:", {"bsd"}),
    (" * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
     "License as published by\n * the Free Software Foundation, either version 3", {"gpl"}),
    ("Released under the terms of a license", set()),
    ("The MIT press released the book under license", set()),
    ("The MIT book was released under the license", set()),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", {"cc-by"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation", {"lgpl"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation", {"agpl"}),
    ("Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and "
     "accompanying documentation covered by\nthis license (the \"Software\") to use, reproduce, display", {"boost"}),
]


def test_labels_of_notices(spark):
    texts = [before + text + after for text, _ in LABELS for before, after in (("", ""), ("lorem " * 50 + "\n", "\n" + "ipsum " * 90))]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r.doc_id: {f.label for f in r.found} for r in found}
    assert [labels[i] for i in range(len(texts))] == [expected for _, expected in LABELS for _ in range(2)]


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
