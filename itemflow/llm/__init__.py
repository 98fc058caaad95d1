"""Text corpus preprocessing for language model training.

Operators take a DataFrame of *documents* with an integer `doc_id` and a `text` column. Unless
documented otherwise, they preserve all input rows and columns and add their annotations as one
output column. An input column with that name is overwritten; no other column name can cause a collision.

Rows with the same `doc_id` and `text` are *duplicate rows* of a single document.
"""
