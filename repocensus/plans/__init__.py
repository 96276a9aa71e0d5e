"""Named queries over the input tables in a data directory.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data also accept an
``output`` path, which defaults to a scratch directory that lasts for the application's lifetime.
Plans only wire tables to operators and jobs, which contain the logic.
"""
