"""Near duplicates and known passages against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

from netpulse.llm import decontamination, licenses, near_duplicates

WORDS = [f"word{i}" for i in range(400)]


def text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def edited(rng, base, times):
    words = base.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def bag(value):
    words = (value or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def expected_groups(rows):
    group = {i: i for i, _ in rows}
    bags = {i: bag(t) for i, t in rows}
    changed = True
    while changed:
        changed = False
        for i in bags:
            for j in bags:
                if i < j and group[i] != group[j] and similarity(bags[i], bags[j]) >= 0.8:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    bases = [text(rng, n) for n in (8, 60, 200, 900)]
    rows = [(10 * b + k, edited(rng, base, k * len(base.split()) // 150)) for b, base in enumerate(bases) for k in range(7)]
    rows += [(100, bases[1].upper()), (101, "a a a a a a a a a"), (102, "a a a a a a"), (103, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(spark, docs).collect()}
    assert got == expected_groups(rows)


def test_an_original_is_linked_to_all_its_edited_copies(spark):
    """The copies are similar to their original, which has the largest id, but not to each other."""
    rng = random.Random(3)
    words = [f"word{i}" for i in range(200)]
    rows = [(1000, " ".join(words))]
    for i in range(2500):
        copy = list(words)
        for at in range(4):
            copy[50 * at + rng.randrange(5, 45)] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    groups = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.group_id, r.group_rows) for r in groups} == {(0, 2501)}


def test_odd_rows_are_kept_apart(spark):
    rows = [(1, None, 7), (2, "", 7), (3, "!!", 7), (4, "same words here", 7), (4, "same words here", 7), (None, "lonely text", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id int")
    groups = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.group_rows) for r in groups)[1:] == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (4, 4, 2)]
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert near_duplicates.near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_items_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    items = [(i, text(rng, n)) for i, n in enumerate((5, 12, 40, 40, 130))] + [(9, None), (10, "")]
    items.append((11, items[2][1]))
    docs = [(0, None), (1, ""), (2, text(rng, 3000))]
    for i, item in items[:5]:
        docs.append((20 + i, f"{text(rng, 37 * i)} {edited(rng, item, len(item.split()) // 45)} {text(rng, 2500)}"))
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    want = {(d, i) for d, t in docs for i, item in items[:5]
            if len(bag(item).keys() & bag(t).keys()) >= 0.8 * len(bag(item))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 4
    clean = decontamination.drop_contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_licenses_ignore_case_and_line_breaks(spark):
    docs = spark.createDataFrame([(1, "x y z\nRELEASED under\nthe MIT license. More"), (2, "the license of MIT"), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT")]


def test_short_and_further_notices_are_found_inside_texts(spark):
    notices = {"MIT identifier": "// SPDX-License-Identifier: MIT", "All rights reserved": "(c) Example. All rights reserved.",
               "CC-BY-SA-4.0 short": "Text under CC BY-SA 4.0", "GPL-2.0 name": "the GNU General Public License, version 2",
               "LGPL name": "the GNU Lesser General Public License", "AGPL name": "GNU Affero General Public License v3",
               "CC0-1.0 name": "CC0 1.0 Universal", "Unlicense": licenses.NOTICES["Unlicense"]}
    rows = [(name, f"some words before\n{notice}\nand some after") for name, notice in notices.items()]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(name, name) for name in notices}


def test_spdx_expressions_name_their_own_licenses():
    found = {"MIT-0": {"MIT-0"}, "Apache-2.0 OR MIT": {"Apache-2.0", "MIT"}, "(GPL-2.0-or-later WITH Classpath-exception-2.0)": {"GPL-2.0"},
             "MIT and more words": {"MIT"}, "CC-BY-SA-4.0.": {"CC-BY-SA-4.0"}, "Own": set()}
    for expression, names in found.items():
        assert licenses.declared_identifiers(f"# SPDX-License-Identifier: {expression}\nimport os") == names
    assert licenses.declared_identifiers(None) == set()


def test_licenses_equal_brute_force(spark):
    rng = random.Random(8)
    names = list(licenses.NOTICES)
    docs = [(i, f"{text(rng, rng.randrange(300))} {licenses.NOTICES[name].upper()}, {text(rng, rng.randrange(900))}") for i, name in enumerate(names)]
    docs += [(1000, None), (1001, ""), (1002, "the BSD 3-Clause License"), (1003, "licensed under the Apache License 2.0")]

    def runs(value, n):
        words = re.findall(r"[^\W_]+", (value or "").lower())
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    want = set()
    for name, notice in licenses.NOTICES.items():
        n = min(5, len(re.findall(r"[^\W_]+", notice)))
        own = runs(notice, n)
        want |= {(i, name) for i, value in docs if len(own & runs(value, n)) >= 0.8 * len(own)}
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    assert {(1002, "BSD-3-Clause name"), (1003, "Apache-2.0 name")} <= want


def test_short_items_are_found_inside_texts(spark):
    docs = [(1, "They ask: what is two plus two, then?"), (2, "What is TWO plus"), (3, "what is plus two"), (4, None)]
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(7, "What is two plus"), (8, "then"), (9, "?")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found.collect()) == [(1, 7, 1.0), (1, 8, 1.0), (2, 7, 1.0)]
