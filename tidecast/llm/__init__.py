"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, all operators follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
* Row-wise operators return one output row per input row, including duplicates, with results in added columns.
  These overwrite input columns of the same name. Other columns pass through unchanged, including nulls.
* Empty input produces an empty result with the same output schema.

No other part of the library imports this package.
"""
