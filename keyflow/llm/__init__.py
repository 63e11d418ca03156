"""Operators that prepare text for language-model training, each a DataFrame-to-DataFrame function.

Nothing else in the package imports this one.
"""
