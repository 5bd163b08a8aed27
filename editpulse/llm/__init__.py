"""Operators that prepare text and embeddings for training language models.

Column operators process each row independently: duplicate rows get the same value, empty input
produces empty output, and other columns are unchanged. DataFrame operators document their own
behavior in these cases. No operator truncates its input text, regardless of length.
"""
