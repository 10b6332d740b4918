"""Operators that prepare a text corpus for training: filtering, deduplication, decontamination, tokens.

Every operator takes a documents DataFrame (``doc_id``, ``text``; further columns are ignored or carried
along) and returns a DataFrame. Beside each operator stands a job of ``(spark, tables_dir)`` that applies it
to the whole ``documents`` table.
"""
