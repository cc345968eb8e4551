"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` and ``text`` columns; page operators read ``page_id``,
``url`` and ``html``. Unless an operator documents otherwise:

- null text, URLs and HTML are treated as empty, and invalid UTF-8 bytes as U+FFFD;
- texts are processed in full, without truncation;
- IDs may be null or duplicated, and every input row is still evaluated;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
