"""Near-duplicate groups equal those of comparing all pairs of full shingle sets."""

import random
import re

from fleetlens.llm.components import connected_components
from fleetlens.llm.near_duplicates import near_duplicate_groups, pairs_by_difference
from tests.llm.helpers import documents


def _set(text):
    words = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def _brute_force(texts):
    sets, group = [_set(t) for t in texts], list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return [(i, len(sets[i]), root(i), root(i) == i) for i in range(len(texts))]


def _texts():
    """Made-up documents: families of edited copies, equal copies, and odd texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    texts = ["", None, "  \n", "One two", "one TWO", "é É", "É é", "a b c d e", "a b c d e f"]
    for family in range(12):
        base = rng.choices(words, k=rng.choice([8, 40, 150]))
        for _ in range(rng.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    # A large family just below the least similarity, of which a few pairs reach it.
    base = rng.choices(words, k=120)
    for _ in range(150):
        copy = list(base)
        for i in rng.sample(range(1, 24), 2):
            copy[5 * i] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + [" ".join(rng.choices(words, k=30_000)), texts[-1]]


def test_strays_of_a_family_are_found_by_their_differences(spark):
    """Sets around a centre, at all distances: no similar pair of different groups is left out."""
    rng = random.Random(9)
    base = set(range(1, 57))
    sets = [sorted(base)] + [sorted(base - set(rng.sample(sorted(base), k)) | {rng.randrange(100, 400) for _ in range(k)})
                             for k in [rng.randrange(12) for _ in range(120)]]
    table = spark.createDataFrame(list(enumerate(sets)), "id long, shingles array<long>")
    people = spark.createDataFrame([(i, i, i % 3 > 0, 0) for i in range(1, len(sets))], "id long, group long, stray boolean, family long")
    got = {tuple(sorted(r)) for r in pairs_by_difference(people, table, 75).collect()}
    similar, pairs = set(), 0
    for i in range(1, len(sets)):
        for j in range(1, i):
            pairs += 1
            common = len(set(sets[i]) & set(sets[j]))
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common) and (i % 3 or j % 3):
                similar.add((j, i))
    assert similar and similar <= got and len(got) < pairs / 2


def test_groups_equal_all_pairs(spark):
    texts = _texts()
    got = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == _brute_force(texts)


def test_empty_table_and_row_without_id(spark):
    assert near_duplicate_groups(documents(spark, ["a"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_groups(rows).collect()), key=str)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}
