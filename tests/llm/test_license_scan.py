import random
import time

from shopfloor.llm.license_scan import TEMPLATES, Scanner, bigrams, find_licenses


def test_notices_in_texts(docs):
    filler = "some other words that mean nothing here "
    texts = [None, "", "license", "Released under the MIT License.",
             filler * 3 + "\nLicensed under CC BY-NC 4.0.\n" + filler,
             filler + "licensed  under the Apache License,\nversion 2.0! " + filler + "İ Released under the MIT license",
             "All of this work is licensed under GNU General Public License, version 3.", filler * 4000,
             "under the bridge", TEMPLATES[2][1]]
    found = {}
    for r in find_licenses(docs(texts)).collect():
        found.setdefault(r.doc_id, []).append((r.begin, r.license, texts[r.doc_id][r.begin:r.end]))
    assert {i: [name for _, name, _ in sorted(rows)] for i, rows in found.items()} == {
        3: ["MIT"], 4: ["CC-BY-NC-4.0"], 5: ["Apache-2.0", "MIT"], 6: ["GPL-3.0"], 9: ["MIT"]}
    assert found[4][0][2] == "Licensed under CC BY-NC 4.0"
    assert find_licenses(docs([])).count() == 0


def test_best_coefficient_matches_all_stretches():
    rng, template = random.Random(9), "a b c d e f g h"
    own = set(bigrams(template))
    scanner = Scanner((("X", template),), 0.6)
    for _ in range(300):
        words = template.split() * rng.randint(1, 2)
        for _ in range(rng.randint(0, 6)):
            words.insert(rng.randrange(len(words)), rng.choice("abcdxyz"))
        text = " ".join(words)
        pairs = bigrams(text)
        best = max(2 * len(own & set(pairs[i:j])) / (len(own) + len(set(pairs[i:j])))
                   for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1))
        got = scanner.scan(text)
        assert abs(max((n[1] for n in got), default=0) - (best if best >= 0.6 else 0)) < 1e-9


def test_relatives_are_told_apart():
    gnu = ("This {} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} Public "
           "License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your "
           "option) any later version.")
    texts = {"GPL-2.0": gnu.format("program", "General", "2"), "GPL-3.0": gnu.format("file", "General", "3"),
             "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
             "LGPL-3.0": gnu.format("library", "Lesser General", "3"),
             "AGPL-3.0": gnu.format("program", "Affero General", "3")}
    whole = {name: text for name, text in TEMPLATES if name.startswith("BSD")}
    texts |= {name: text.replace("COPYRIGHT HOLDER", "REGENTS").replace("copyright holder", "University")
              for name, text in whole.items()}
    scanner = Scanner(TEMPLATES, 0.8)
    assert {name: [n[0] for n in scanner.scan(f"Some words. {text} More words.")] for name, text in texts.items()} == {
        name: [name] for name in texts}


def test_repeated_text_takes_time_in_proportion():
    scanner, begin = Scanner(TEMPLATES, 0.8), time.monotonic()
    assert len(scanner.scan("Licensed under the MIT License. " * 30_000)) == 30_000
    assert scanner.scan("of the " * 150_000 + "license") == []
    assert time.monotonic() - begin < 60
