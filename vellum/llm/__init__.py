"""Preparation of text corpora for language-model training.

Operators on documents and web pages: exact repeated-passage removal, near-duplicate groups,
benchmark decontamination, quality and toxicity scores, rule statistics, main-text extraction,
web archives, token files and sequence packing. Each module holds one operator with a general
interface; :mod:`vellum.llm.queries` applies them to a folder of tables.
"""
