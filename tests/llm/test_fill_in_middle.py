"""Rearranged documents against plain Python, and the way back to their texts."""

import hashlib
import re

from pyspark.sql import functions as F

from fleetlens.llm.fill_in_middle import fill_in_middle, original_text
from tests.llm.helpers import documents

#: Made-up texts with markers, parts of markers, control characters and characters of all lengths.
TEXTS = ["", None, "a", "\x00", "ab12 cd\n", "<P>", "x <M> y", "<P <S> z", "é\U0001f600ß ÿabc", "<", "a<b>S>", "<" * 40,
         "Ab cd, " * 3000] + [f"text {i} with <{i}> words; ñ" for i in range(150)]


def plain(doc_id, text, seed=1):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lo, hi = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:lo], tokens[lo:hi], tokens[hi:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_python_and_restores_texts(spark):
    docs = documents(spark, TEXTS).withColumn("output", F.lit(1)).withColumn("plain", F.lit("x"))
    rows = fill_in_middle(docs).withColumn("original", original_text()).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [plain(i, t) for i, t in enumerate(TEXTS)]
    assert [r["original"] for r in rows] == [t or "" for t in TEXTS]
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_seed_shares_repeats_and_empty_table(spark):
    assert fill_in_middle(documents(spark, ["a"]).where("false")).count() == 0
    twice = spark.createDataFrame([(7, "some text here")] * 2 + [(None, "b")], "doc_id long, text string")
    rows = fill_in_middle(twice, seed=3, plain_percent=0).orderBy(F.desc("doc_id")).collect()
    assert rows[0] == rows[1] and tuple(rows[0])[1:] == plain(7, "some text here", 3)
    forms = fill_in_middle(documents(spark, TEXTS), plain_percent=0, suffix_first_percent=100).groupBy("form").count()
    assert dict(forms.collect()) == {"spm": len(TEXTS) - 5, "plain": 5}
