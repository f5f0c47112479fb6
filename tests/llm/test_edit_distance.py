import random

import numpy as np

from fleetlens.llm.edit_distance import pair_differences, within_edits


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_agrees_with_the_distance_table():
    rng = random.Random(7)
    for _ in range(2000):
        a, b = ("".join(rng.choices("abé😀", k=rng.randint(0, 12))) for _ in "ab")
        edits = distance(a, b)
        assert [within_edits(a, b, most) for most in range(13)] == [edits <= most for most in range(13)]


def test_finds_the_exact_bound_of_long_texts():
    rng = random.Random(8)
    for size in (64, 300, 700):
        a = "".join(rng.choices("abcdefgh ", k=size))
        b = "".join(rng.choice("xyz") if rng.random() < 0.1 else c for c in a)
        edits = distance(a, b)
        assert within_edits(a, b, edits) and not within_edits(a, b, edits - 1)


def test_differing_pairs_never_exceed_four_for_each_edit():
    rng = random.Random(3)
    texts, edited, edits = [], [], []
    for i in range(300):
        text = rng.choices("abcdé 日", k=i % 60)
        other = list(text)
        for _ in range(i % 7):
            at = rng.randrange(len(other) + 1)
            other[at:at + rng.randint(0, 1)] = rng.choices("abcdé 日", k=rng.randint(0, 1))
        texts, edited, edits = texts + ["".join(text)], edited + ["".join(other)], edits + [i % 7]
    assert (pair_differences(texts, edited) <= 4 * np.array(edits)).all()
    assert pair_differences(["abcdefgh" * 9], ["stuvwxyz" * 9])[0] > 100


def test_runs_of_four_tell_texts_of_the_same_syllables_apart():
    """Made-up lines of one set of syllables; each is compared with another and with an edited copy."""
    rng = random.Random(5)
    syllables = ["".join(rng.choices("aeinorst ", k=rng.randint(2, 4))) for _ in range(40)]
    lines = ["".join(rng.choices(syllables, k=200)) for _ in range(40)]
    edited = [x[:50] + "z" + x[51:200] + x[210:] for x in lines]
    allowed = [len(x) // 10 for x in lines]
    far = pair_differences(lines, lines[1:] + lines[:1], bins=4096, run=4)
    assert (far > 8 * np.array(allowed)).all()
    assert (pair_differences(lines, edited, bins=4096, run=4) <= 8 * 11).all()
