"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents: language identification,
benchmark decontamination, sequence packing, near-duplicate, line and exact
deduplication, URL and toxicity filters, a quality classifier and token counts.
``queries`` applies them to the tables of a folder.
"""
