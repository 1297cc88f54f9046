"""LLM training data preparation: filtering, deduplication, tokenization and chat processing.

See ``documents`` for the null handling, tie-breaking and extra-column rules shared by all
operators. Nothing else in the library imports this package.
"""
