"""Spark jobs that prepare text for training language models. Nothing else imports this package.

A documents table has at least ``doc_id`` and ``text``. Unless an operator documents otherwise:

* It returns every input row with its output columns added. Input columns with the same names are
  replaced; all others pass through, regardless of name.
* Null text is treated as empty, and text is never truncated.
* IDs may be null or duplicated. Rows with the same ID but different text are distinct documents.
* Empty input produces an empty result with the usual schema.
"""
