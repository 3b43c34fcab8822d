"""Preparing text corpora for training language models.

Each operator takes a DataFrame and adds its result as columns. All of them hold to the same rules:

- Every input row comes back, repeated rows and rows with null or repeated ids included, unless removing or
  repeating rows is the operator's purpose.
- A null text counts as an empty one, and a text is always read to its end.
- Other columns are passed on. One that has the name of a result column is replaced by it.
- An empty table gives an empty result with the usual columns.
- Results depend on the rows and the seed, not on their order or partitioning.

The rest of the library does not depend on this package.
"""
