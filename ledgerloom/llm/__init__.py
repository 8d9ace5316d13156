"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and reads only the columns
it names. Unless documented otherwise, null text is treated as empty, very long text is processed in
full with no special handling, every input row produces one result (including duplicate rows and
rows with a null id), and empty input produces empty output.
"""
