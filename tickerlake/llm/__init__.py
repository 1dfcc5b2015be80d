"""Operations on text and vector corpora: filtering, deduplication, search, packing and extraction.

Each module holds one operation with its own interface on DataFrames; ``queries`` applies
them to a folder of tables.
"""
