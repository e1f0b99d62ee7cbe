"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to stored tables with production settings.  Texts are read whole, every row
gets a result, and intermediate tables go to the shared checkpoint folder.
"""
