"""Small frames of documents for the tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang=None, source=None, partitions=3):
    """A table of documents with the ids 0, 1, ... in ``partitions`` partitions."""
    rows = [(i, t, lang, source, len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)
