"""Operations that prepare text corpora for training language models.

Each module holds one operation with its own interface; ``jobs`` applies them
to a folder of tables. Nothing else in the library imports this package.
"""
