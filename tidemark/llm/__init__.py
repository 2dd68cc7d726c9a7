"""Jobs that prepare text, pages and vectors for training language models.

Each module holds one operator with a general DataFrame interface; ``jobs``
has the ready-made ``(spark, data_dir)`` queries over the standard tables.
Nothing else in the library depends on this subpackage.
"""
