"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Input columns are resolved by name, and extra columns are allowed. An output column overwrites any
  input column with the same name.
- Empty input produces an empty result with the same output schema.
- Texts are processed in full, regardless of length.
- Intermediate results are written to the cluster's shared storage, so losing an executor only
  requires recomputing the current step.
"""
