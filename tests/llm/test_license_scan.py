import os
import random
import re

import pytest

from vigil.llm.license_scan import NOTICES, find_licenses


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, length=5):
    words = words_of(text)
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force(texts, min_containment=0.8):
    out = set()
    for doc_id, text in texts.items():
        for name, notice in NOTICES.items():
            length = min(5, len(words_of(notice)))
            own, theirs = set(shingles(notice, length)), set(shingles(text, length))
            decisive = [tuple(words_of(part)) for part in re.findall(r"\{(.*?)\}", notice, re.S)]
            holds = lambda shingle, part: any(shingle[i : i + len(part)] == part for i in range(length))
            told_apart = all(any(holds(shingle, part) for shingle in own & theirs) for part in decisive)
            if told_apart and len(own & theirs) >= min_containment * len(own):
                out.add((doc_id, name))
    return out


def test_notices_among_other_words(make_docs, odd_texts):
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choices(["licensed", "under", "the", "license", "work", "grüße", "42"], k=n))
    texts = {i: text for i, text in odd_texts if i is not None}
    for number, notice in enumerate([*NOTICES.values()] * 4):
        words = re.sub("[{}]", "", notice).split()
        if number % 4 == 3 and len(words) > 25:
            words[2] = "changed"
        texts[100 + number] = f"{filler(number)}\n{'  '.join(words).upper()}\n{filler(number % 7)}"
    texts[99] = " ".join(words * 2)
    found = find_licenses(make_docs(texts)).collect()
    assert {(r.doc_id, r.license) for r in found} == brute_force(texts)
    assert len(found) == len({(r.doc_id, r.license) for r in found})
    assert all(r.first_word <= r.doc_id - 100 + 1 for r in found if r.doc_id >= 100)


def test_versions_are_told_apart(make_docs):
    # Public wording of the titles and notices of related licences.
    free = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    names = {
        "GPL-2.0": ("program", "General Public", "2"),
        "GPL-3.0": ("program", "General Public", "3"),
        "LGPL-2.1": ("library", "Lesser General Public", "2.1"),
        "LGPL-3.0": ("library", "Lesser General Public", "3"),
        "AGPL-3.0": ("program", "Affero General Public", "3"),
    }
    dates = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
    texts, expected = {}, {}
    for number, (name, (thing, title, version)) in enumerate(names.items(), 1):
        texts |= {number: free.format(thing, title, version), 10 + number: f"GNU {title} License\n Version {version}, {dates[name]}\n\nCopyright"}
        expected |= {number: {name}, 10 + number: {name}}
    texts[21], expected[21] = free.format("program", "General Public", "4"), set()
    found = find_licenses(make_docs(texts)).collect()
    assert {i: {r.license.split("/")[0] for r in found if r.doc_id == i} for i in texts} == expected


LICENSE_TEXTS = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(LICENSE_TEXTS), reason="the system has no licence texts")
def test_whole_licence_texts(make_docs):
    names = {name: f"{name}.0" if re.fullmatch(r"A?L?GPL-\d", name) else name for name in os.listdir(LICENSE_TEXTS) if re.search(r"\d$", name)}
    texts = {i: open(f"{LICENSE_TEXTS}/{name}", encoding="utf-8").read() for i, name in enumerate(sorted(names))}
    found = find_licenses(make_docs(texts)).collect()
    for i, name in enumerate(sorted(names)):
        licenses = {r.license.split("/")[0] for r in found if r.doc_id == i}
        assert licenses - {"LicenseRef-All-Rights-Reserved"} == {names[name]}


def test_odd_input(make_docs, odd_texts):
    assert find_licenses(make_docs({})).collect() == []
    assert find_licenses(make_docs(odd_texts)).collect() == []
    twice = find_licenses(make_docs([(1, NOTICES["MIT/1"]), (1, NOTICES["MIT/1"]), (None, NOTICES["MIT/1"])])).collect()
    assert sorted((r.doc_id or 0, r.license, r.containment, r.first_word) for r in twice) == [(0, "MIT/1", 1.0, 0), (1, "MIT/1", 1.0, 0)]
    with pytest.raises(ValueError):
        find_licenses(make_docs({}), notices={"no word": "..."})


def test_notices_of_few_words(make_docs):
    texts = {1: "All rights reserved.", 2: "one two three (c) 2020 ALL  RIGHTS\nreserved", 3: "all rights are reserved", 4: "rights reserved"}
    found = find_licenses(make_docs(texts)).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [(i, "LicenseRef-All-Rights-Reserved/1", at) for i, at in ((1, 0), (2, 5))]
    found = find_licenses(make_docs(texts), notices={"a": "two", "b": "rights are reserved", "c": "one two three c"}).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [(2, "a", 1), (2, "c", 0), (3, "b", 1)]
