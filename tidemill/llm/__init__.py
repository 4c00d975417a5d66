"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, tokenise.

Operators take a DataFrame with the columns ``doc_id`` and ``text`` and ignore all others, regardless of
name. Unless documented otherwise, null text is treated as empty, ids may be null or duplicated, and
empty input produces an empty result. The rest of the library does not depend on this package.
"""
