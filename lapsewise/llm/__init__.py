"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and shard.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column, both nullable. It may have
duplicate rows and extra columns with arbitrary names; each operator documents how it handles them.
A word is a sequence of characters other than space and U+0009 to U+000D.

Nothing else in lapsewise depends on this package.
"""
