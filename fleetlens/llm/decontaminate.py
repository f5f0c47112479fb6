"""Finding benchmark text in training documents with a positional inverted index.

The index holds a posting (term, document, position) for every occurrence of the phrases'
terms in the training text.  For each phrase the postings of its rarest term give the places
where it could start; shifting the other terms' postings by their offsets in the phrase and
intersecting them, rarest first, leaves the places where it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.joins import sized_broadcast
from fleetlens.llm.storage import stored

#: ASCII digits, ASCII letters and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands after the last word of each document, so that its position is the number of words.
END = " end"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text column in their own case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _term(word: str) -> Column:
    """The word with A-Z in lower case; translating is slow, so only words that have capitals pay for it."""
    return F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def phrase_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """Phrases (``item_id``, ``window``, ``terms``): every run of ``length`` words of an item, or all its
    words if it has fewer.  ``window`` is a number that equal phrases share; items without words have none."""
    rows = items.select(F.col(item_id).alias("item_id"), words(text).alias("w")).where("size(w) > 0")
    rows = rows.select("item_id", F.transform("w", lambda x: F.translate(x, _UPPER, _LOWER)).alias("w"))
    last = F.greatest(F.size("w") - length, F.lit(0))
    terms = F.slice("w", F.col("first") + 1, length)
    return (rows.select("item_id", "w", F.explode(F.sequence(F.lit(0), last)).alias("first"))
            .select("item_id", F.xxhash64(terms).alias("window"), terms.alias("terms")).distinct())


def positional_index(docs: DataFrame, phrases: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings (``term``, ``doc_id``, ``pos``) of all occurrences of the phrases' terms, and of
    the end of each document."""
    terms = phrases.select(F.explode("terms").alias("word")).union(docs.sparkSession.sql(f"select '{END}'")).distinct()
    terms = terms.select("word", F.xxhash64("word").alias("term"))
    tokens = F.posexplode(F.concat(words(text), F.array(F.lit(END)))).alias("pos", "raw")
    tokens = docs.select(F.col(doc_id).alias("doc_id"), tokens)
    tokens = tokens.select("doc_id", "pos", _term("raw").alias("word"))
    return stored(tokens.join(sized_broadcast(stored(terms, "terms")), "word").select("term", "doc_id", "pos"), "postings")


def _ranked_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with ``ranked``: (frequency, offset, term) of each of its terms, the rarest first."""
    phrases = phrases.dropDuplicates(["window"])
    frequency = sized_broadcast(stored(index.groupBy("term").agg(F.count("*").alias("n")), "terms"))  # the phrases' terms
    terms = phrases.select("window", F.posexplode("terms").alias("shift", "word"))
    terms = terms.withColumn("term", F.xxhash64("word")).join(frequency, "term")
    ranked = terms.groupBy("window").agg(F.sort_array(F.collect_list(F.struct("n", "shift", "term"))).alias("ranked"))
    return phrases.select("window", F.size("terms").alias("length")).join(ranked, "window")


def _candidates(index: DataFrame, ranked: DataFrame) -> DataFrame:
    """Postings of each phrase's rarest term, with the phrase."""
    anchors = ranked.withColumn("term", F.col("ranked")[0]["term"])
    return index.join(sized_broadcast(anchors), "term")


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences of phrases: ``doc_id``, ``start``, ``length``, ``window``."""
    ranked = stored(_ranked_terms(index, phrases).where(F.size("ranked") == F.col("length")), "phrases")
    start = F.col("pos") - F.col("ranked")[0]["shift"]
    found = _candidates(index, ranked).select("doc_id", start.alias("start"), "length", "window", "ranked")
    found = found.where("start >= 0")
    # The second-rarest term first: it leaves few places at which to look for the frequent terms.
    for first, last in ((1, 2), (2, None)):
        rest = F.slice("ranked", first + 1, F.greatest(F.size("ranked") - first, F.lit(0)) if last is None else last - first)
        found = stored(found.withColumn("rest", rest), "candidates")
        wanted = found.select("doc_id", "start", "window", F.explode("rest").alias("t")).select(
            "doc_id", "start", "window", F.col("t.shift").alias("shift"), F.col("t.term").alias("term"),
            (F.col("start") + F.col("t.shift")).alias("pos"))
        there = index.join(sized_broadcast(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
        there = there.join(sized_broadcast(wanted.select("term").distinct()), "term", "left_semi")
        place = ["doc_id", "start", "window"]
        seen = (wanted.join(there, ["doc_id", "pos", "term"]).groupBy(*place)
                .agg(F.count_distinct("shift").alias("seen")))
        found = found.join(seen, place, "left").where(F.coalesce("seen", F.lit(0)) == F.size("rest")).drop("seen", "rest")
    return found.select("doc_id", "start", "length", "window").distinct()


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Places where all terms of a phrase stand near each other in any order.

    Returns ``doc_id``, ``pos`` (of the rarest term) and ``window`` where every distinct term
    occurs fewer than ``span`` words from the rarest one.
    """
    ranked = stored(_ranked_terms(index, phrases).where(F.size("ranked") == F.col("length")), "phrases")
    terms = F.array_distinct(F.transform("ranked", lambda t: t["term"]))
    near = _candidates(index, ranked).select("doc_id", "pos", "window", terms.alias("terms"))
    block = F.floor(F.col("pos") / span)
    wanted = (near.withColumn("term", F.explode("terms")).withColumn("block", F.explode(F.array(block - 1, block, block + 1))))
    there = index.select("doc_id", "term", F.col("pos").alias("at"), block.alias("block"))
    seen = wanted.join(there, ["doc_id", "term", "block"]).where(F.abs(F.col("at") - F.col("pos")) < span)
    return (seen.groupBy("doc_id", "pos", "window")
            .agg(F.count_distinct("term").alias("seen"), F.max(F.size("terms")).alias("all"))
            .where("seen = all").select("doc_id", "pos", "window"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", length: int = 10) -> DataFrame:
    """For every document ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window of
    benchmark text) and ``items`` (ids of the items with occurring windows, as sorted strings).

    Null texts have no words.  ``doc_id`` identifies a document: repeated rows share their result.
    Items that share an id count as one; the words of items without id are hit, but not named.
    An empty benchmark hits nothing.  Other columns are ignored.
    """
    phrases = stored(phrase_windows(items, item_id, item_text, length), "windows")
    index = positional_index(docs, phrases, doc_id, text)
    matches = stored(phrase_matches(index, phrases), "matches")
    covered = matches.select("doc_id", "start", "length").distinct()
    covered = covered.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    owners = sized_broadcast(phrases.select("window", "item_id").where("item_id is not null"))
    named = matches.select("doc_id", "window").distinct().join(owners, "window")
    found = named.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    sizes = index.where(F.col("term") == F.xxhash64(F.lit(END))).select("doc_id", F.col("pos").cast("long").alias("n_words"))
    return sizes.join(hits.join(found, "doc_id", "left"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
