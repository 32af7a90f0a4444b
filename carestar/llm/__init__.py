"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or pages):
token counts, token files, sequence packing, exact and near copies,
benchmark passages, URL rules, toxicity, licences and language.  Functions
take a DataFrame plus column names and return a DataFrame; what must be read
more than once is written as Parquet under ``spark.checkpoint.dir``, so a
lost executor costs its own tasks only.
"""
