"""Collocations, fingerprints and ranked search against plain versions, on texts made up for the test."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from netpulse.llm import fingerprints, phrases, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \t\n", "one", "One TWO", "é\x1cß Ünder\xa0score", "...!?", "a,b;c:d", "x " * 5_000, "the the the the the"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "hall", "Éire", "über", "a-b", "x1"]
    made = [" ".join(draw.choices(words, range(11, 0, -1), k=draw.randint(1, 120))) for _ in range(250)]
    made = [re.sub(" of ", lambda m: draw.choice([" of ", ". ", ",\t", "\r\n"]), t) for t in made]
    return ODD_TEXTS + made + made[:30] + ["new york city hall " * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "und", "de"][i % 4], "clashes", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n long").repartition(5)


def plain_collocations(rows, best, least):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 80 * f[p[i:i + k]]}
        rows = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(result)


def test_collocations_equal_a_plain_count(spark, docs):
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], 40, 5)
    got = phrases.find_collocations(spark, docs, best=40, least=5).collect()
    assert sorted(map(tuple, got)) == want and len(want) > 60


@pytest.mark.parametrize("most_words", [20, 500_000])
def test_early_runs_hold_all_phrases(docs, monkeypatch, most_words):
    """With small limits tables burst, runs are written early and texts are cut."""
    for name, value in (("HELD_PHRASES", 50), ("TABLE_ENTRIES", 3), ("_MOST_WORDS", most_words), ("_TEXT_BYTES", 500)):
        monkeypatch.setattr(phrases, name, value)
    monkeypatch.setattr(phrases, "pieces", lambda data: re.findall(rb"\s*\S+(?:\s+\S+){0,5}", data))
    rows = [(r.lang or "und", r.text) for r in docs.collect() if r.text is not None]
    batch = pa.record_batch({"lang": [r[0] for r in rows], "text": [r[1].encode() for r in rows]})
    counted, plain = Counter(), Counter()
    for run in phrases._Phrases()(iter([batch])):
        own = list(zip(*(run[c].to_pylist() for c in ("lang", "phrase", "n"))))
        assert own == sorted(own, key=lambda r: (r[0], r[1].encode()))
        for lang, phrase, n in own:
            counted[lang, phrase] += n
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            plain.update((lang, " ".join(words[i:i + k])) for k in (2, 3, 4) for i in range(len(words) - k + 1))
    assert counted == plain


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_equal_a_plain_version(spark, docs, texts, monkeypatch):
    got = {r.doc_id: r for r in fingerprints.fingerprint_groups(spark, docs).collect()}
    want = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{f:016x}" for f in want]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(want)
    monkeypatch.setattr(fingerprints, "pieces", lambda data: re.findall(rb"\s*\S+(?:\s+\S+){0,5}", data))
    assert [fingerprints.fingerprint(None if t is None else t.encode()) for t in texts] == want


def test_similar_fingerprints_share_a_key():
    draw = np.random.default_rng(5)
    first = draw.integers(0, 2 ** 64, 3_000, np.uint64)
    second = first.copy()
    for _ in range(4):
        second ^= np.uint64(1) << draw.integers(0, 64, len(first), np.uint64)
    assert all(np.intersect1d(a, b).size for a, b in zip(fingerprints.golay_keys(first), fingerprints.golay_keys(second)))


@pytest.mark.parametrize("crowded", [1, 5, 4_096])
def test_links_join_all_similar_fingerprints(spark, crowded):
    draw = random.Random(8)
    centres = [draw.getrandbits(64) for _ in range(8)]
    prints = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for c in centres for _ in range(12)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(f,) for f in signed], "fingerprint long")
    group = {f: f for f in prints}
    for row in fingerprints.fingerprint_links(spark, rows, crowded).collect():
        a, b = row.a % 2 ** 64, row.b % 2 ** 64
        assert (a ^ b).bit_count() <= 4
        group = {f: group[a] if g == group[b] else g for f, g in group.items()}
    want = plain_groups(prints)
    assert len({(group[f], w) for f, w in zip(prints, want)}) == len(set(want)) == len(set(group.values()))


def test_ranks_equal_full_scores(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "_FIRST_DEPTH", 2)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 300)
    items = {1: "New York, city!", 2: None, 3: "", 4: "the a b x1 Éire", 5: "absent", 6: "one two ünder the of"}
    rows = spark.createDataFrame([*items.items(), (5, "HALL"), (6, items[6])], "item_id long, text string")
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [Counter(term.findall((t or "").translate(LOWER))) for t in texts]
    n_docs, length = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(w for c in held for w in c)
    want = []
    for item, text in (items | {5: "absent hall"}).items():
        scores = []
        for doc, c in enumerate(held):
            m = 10 + 90 * c.total() * n_docs // length
            own = set(term.findall((text or "").translate(LOWER))) & set(c)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w in own), doc))
        want += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    got = ranked_search.rank_documents(spark, docs, rows).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 30


def test_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    none = docs.limit(0)
    assert phrases.find_collocations(spark, none).count() == 0
    assert fingerprints.fingerprint_groups(spark, none).count() == 0
    assert ranked_search.rank_documents(spark, none, items).count() == 0
    assert ranked_search.rank_documents(spark, docs, items.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "other words here now"), (4, "a b c d"), (4, "a b c d")], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.component_id or 0) for r in fingerprints.fingerprint_groups(spark, rows).collect())
    assert got == [(False, 4), (False, 4), (True, 0), (True, 4)]
