"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator that works on any DataFrame with a text column;
``jobs`` applies them to a folder of corpus tables. Nothing else in the library
depends on this subpackage.
"""
