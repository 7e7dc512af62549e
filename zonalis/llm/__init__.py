"""Text corpus preprocessing for language-model training.

Operators select only the columns they need, so extra input columns cannot cause name collisions.
Null text is treated as an empty string. Nothing else in the library depends on this subpackage.
"""
