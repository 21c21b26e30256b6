"""Operators that prepare a corpus for language-model training.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
each operator returns every input row with added columns and follows these conventions:

* Null text is treated as an empty string, and texts are always processed in full.
* Ids may be null or duplicated. Where order matters, null ids sort last and ties on id are
  broken by a hash of the text.
* Other columns pass through unchanged, but one with the same name as an output column is replaced.
* Empty input produces an empty result with the usual schema.

Spark handles partitioning and shuffling, and tasks process bounded chunks with NumPy and Arrow.
Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
Operators scan their input several times and expect the same rows in the same order each time, so
materialize or checkpoint the result of a shuffle before passing it in.
"""
