"""Built-in jobs that run on a :class:`~casemill.sources.dataset.Dataset`.

A job takes ``(spark, data_dir)``, returns a DataFrame and never modifies the dataset. Output is
written to a new folder in the shared scratch space: pages to ``bronze`` and tables to
``warehouse``. Pass ``work_dir`` to a load job to persist its output and resume on the next run.
"""
