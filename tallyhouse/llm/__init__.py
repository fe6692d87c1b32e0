"""Text corpus preprocessing for language model training.

Operators are DataFrame transformations. `jobs` runs each one on a data directory, and `stages`
defines the corpus pipeline stages. Nothing else in the library depends on this subpackage.

Unless an operator documents otherwise:

- Null text is treated as an empty string, and input text is never truncated.
- Each row is a separate document. IDs may be null or duplicated.
- Other input columns pass through, but an output column overwrites one with the same name.
- Empty input produces an empty result with the usual schema.
"""
