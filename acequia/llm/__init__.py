"""Operators that prepare a text corpus for training a language model.

Unless its docstring says otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and follows these
rules:

- Other columns pass through. An output column replaces an input column of the same name.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Per-document operators return one row per input row, regardless of its ``doc_id``. Cross-document operators
  first apply ``corpus.deduplicate_by_doc_id``.

Nothing outside this subpackage depends on it.
"""
