"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- invalid UTF-8 bytes are decoded as U+FFFD;
- duplicate rows are treated as separate documents and get the same result;
- extra columns pass through, unless overwritten by an output column of the same name;
- empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor requires
rerunning only that executor's tasks.
"""
