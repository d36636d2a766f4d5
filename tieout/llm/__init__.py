"""Operators that prepare a text corpus for training language models.

Spark partitions, shuffles and joins the data. Within a task, the operators process bounded-size chunks with NumPy
and Arrow. A text is never split across tasks, so a task needs memory of about 30 times the size of its longest text.
"""
