"""Text corpus preprocessing for language model training.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, each operator:

- returns one row per input row and evaluates each row on its own text, even if its ``doc_id`` is
  null or duplicated;
- passes other columns through unchanged, but overwrites any that share a name with one of its
  output columns;
- returns an empty DataFrame with the usual output schema for empty input.

Intermediate results are checkpointed to ``spark.checkpoint.dir`` to tolerate executor loss.
"""
