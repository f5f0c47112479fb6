"""Fingerprint groups against comparing all pairs."""

import random
import re

import pytest
import xxhash

from fleetlens.llm import fuzzy_fingerprints
from tests.llm.helpers import documents


def plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)] if n else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    """Made-up texts: long ones with few words changed, equal ones, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)] + ["É", "\U0001f600", "a\x00b", "X"]
    texts = ["", None, " \n", "One", "one", "a B\tc", "A b c", "a b c d"]
    for length, copies in [(5, 3), (400, 40), (3000, 30)]:
        base = rng.choices(words, k=length)
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3])):
                copy[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert 20 < len({g for g in groups}) < len(texts) - 10  # some fingerprints link, some do not
    got = fuzzy_fingerprints.fingerprint_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["fingerprint"] % 2**64, r["component_id"]) for r in got] == list(zip(prints, groups))


@pytest.mark.parametrize("seed", range(3))
def test_links_connect_what_all_pairs_connect(spark, seed):
    """Random fingerprints with neighbours at one to four bits, in one crowded family and many small ones."""
    rng = random.Random(seed)
    prints = []
    for copies in [150] + [3] * 60:
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(copies)]
    prints = list(dict.fromkeys(prints))
    rows = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    links = fuzzy_fingerprints.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long, first_id long"))
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in found)
    group = dict(fuzzy_fingerprints.connected_components(links).collect())
    assert [group.get(i, i) for i in range(len(prints))] == plain_groups(prints)


def test_long_text_in_blocks_and_odd_tables(spark):
    text = "Aa bb CC dd ee " * 90
    assert {fuzzy_fingerprints.fingerprint(text.encode(), block=n) % 2**64 for n in (1, 7, 448, 10**6)} == {plain_fingerprint(text)}
    assert fuzzy_fingerprints.fingerprint_groups(documents(spark, ["a"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1), (4, "a b", 2), (4, "a b", 3), (None, "zz", 4)],
                                 "doc_id long, text string, fingerprint int")
    got = sorted((str(r["doc_id"]), str(r["component_id"])) for r in fuzzy_fingerprints.fingerprint_groups(rows).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
