"""Preparing text corpora for training language models, as Spark jobs.

``jobs`` holds ready-made jobs of ``(spark, base_dir)`` over the ``documents``,
``benchmark`` and ``labels`` tables; the other modules hold one operator each,
``DataFrame -> DataFrame`` over any table with ``doc_id`` and ``text``.
"""
