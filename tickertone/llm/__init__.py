"""Text corpus preprocessing for language-model training.

Each operator reads the columns that it documents and ignores all others. Columns that it adds
overwrite input columns of the same name. Ids are integers, and null text is treated as empty. The
rest of the library does not depend on this package.
"""
