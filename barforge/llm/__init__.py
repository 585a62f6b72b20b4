"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take DataFrames and read only their documented columns, so extra columns can have any name.
Operators that filter or rewrite documents preserve all input columns. Empty input produces an empty
result.
"""
