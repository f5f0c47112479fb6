"""Property checks with generated inputs."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.functions.json_leaves import leaves
from fleetlens.operators import export
from fleetlens.schemas import FLEET_WAITS, WAIT_SAMPLES
from tests.helpers import ts

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=5))
docs = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=4), st.dictionaries(st.text("abcxyz", min_size=1, max_size=3), inner, max_size=4)),
    max_leaves=20)


def shuffled(doc, rng):
    if isinstance(doc, list):
        items = [shuffled(x, rng) for x in doc]
        rng.shuffle(items)
        return items
    if isinstance(doc, dict):
        items = list(doc.items())
        rng.shuffle(items)
        return {k: shuffled(v, rng) for k, v in items}
    return doc


@given(st.dictionaries(st.text("abc", min_size=1, max_size=2), docs, max_size=5), st.integers(0, 1000))
@settings(max_examples=200, deadline=None)
def test_permuting_keys_and_elements_keeps_the_leaf_set(doc, seed):
    a = set(leaves(json.dumps(doc)))
    b = set(leaves(json.dumps(shuffled(doc, random.Random(seed)))))
    assert a == b


@given(st.sets(st.integers(1, 400), min_size=1, max_size=60), st.integers(0, 50), st.integers(1, 7))
@settings(max_examples=10, deadline=None)
def test_pages_cover_each_eligible_row_once(spark_session, ids, cursor, size):
    rows = [(i, "s", ts(i), "W", None, 1) for i in sorted(ids)]
    df = spark_session.createDataFrame(rows, FLEET_WAITS)
    planned = {r.id: r.batch_no for r in export.plan_export_batches(df, cursor, size).collect()}
    eligible = sorted(i for i in ids if i > cursor)
    assert sorted(planned) == eligible
    assert [planned[i] for i in eligible] == [k // size for k in range(len(eligible))]


def recursive_leaves(node, path=None, root=True):
    """A plain recursive walk, written independently of the iterative helper."""
    out = []
    if isinstance(node, dict):
        for k, v in node.items():
            out += recursive_leaves(v, k if path is None else f"{path} -> {k}", False)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            seg = str(i) if root else "#"
            out += recursive_leaves(v, seg if path is None else f"{path} -> {seg}", False)
    elif path is not None:
        if node is None:
            out.append((path, None))
        elif node is True or node is False:
            out.append((path, "true" if node else "false"))
        else:
            out.append((path, str(node)))
    return out


@given(st.one_of(st.dictionaries(st.text("abc", min_size=1, max_size=2), docs, max_size=5),
                 st.lists(docs, max_size=4)))
@settings(max_examples=300, deadline=None)
def test_iterative_walk_equals_recursive_walk(doc):
    assert sorted(leaves(json.dumps(doc)), key=str) == sorted(recursive_leaves(doc), key=str)
