"""Text corpus preprocessing for language model training.

The operators take DataFrames with `doc_id` and `text` columns. Null text is treated as empty, texts
are processed in full, and empty input produces empty output. Row-level operators add their columns
to the input, overwriting columns with the same names, and give duplicate rows identical results.
All other operators read only the columns they specify.
"""
