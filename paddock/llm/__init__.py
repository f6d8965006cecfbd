"""Operations for preparing language-model training text at scale.

Each module holds one operator over a table of documents (or raw web pages)
and the job that applies it to a stored folder of tables.
"""
