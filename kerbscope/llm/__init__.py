"""Text corpus preprocessing for language model training.

The operators take tables of documents (``doc_id``, ``text``), web pages or conversation turns.
Unless documented otherwise, null text is treated as empty, a null id is a valid id, rows with
duplicate ids are each evaluated on their own text, extra columns are ignored regardless of their
names, and empty input produces empty output. Texts are never truncated on read.

Nothing else in kerbscope depends on this package.
"""
