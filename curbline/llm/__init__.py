"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

Document operators take a DataFrame with ``doc_id``, ``text`` and any extra columns. IDs may be
null or duplicated. When selecting the smallest ID, nulls sort last. Extra columns never collide
with internal columns, but are overwritten by output columns of the same name.
"""
