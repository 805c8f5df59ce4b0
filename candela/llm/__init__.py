"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and, at its end, the job that applies it to
the landed tables. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
