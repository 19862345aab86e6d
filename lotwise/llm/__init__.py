"""Operators that prepare text corpora for training language models.

Documents are rows with a ``text`` and usually a ``doc_id``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- every row is a separate document, even if its ``doc_id`` is null or duplicated;
- an output column replaces an input column of the same name, and no other name is reserved;
- empty input produces an empty result with the usual schema.
"""
