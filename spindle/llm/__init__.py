"""Text-corpus operators for building language-model training data.

Each module holds one operator over a table of documents: duplicate removal
(whole texts, near copies and repeated passages), language and toxicity
scores, benchmark decontamination, tokenising, token files, token totals and
shards.  ``queries`` applies them to a folder of tables.
"""
