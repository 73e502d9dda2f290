"""Prepare text for language model training: filter, deduplicate, score, tokenize and shard.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have a ``text`` column and, where documented, a ``doc_id``. Null text is treated as empty.
- Ids may be null or duplicated. An operator that adds columns returns one row per input row.
- An added column replaces any input column with the same name; all others pass through.
- An empty input produces an empty result with the usual schema.
"""
