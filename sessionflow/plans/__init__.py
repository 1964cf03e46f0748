"""Composed jobs and reports.

Each public function here takes ``(spark, data_dir)`` - a folder holding the
input tables as Parquet (``plays``, ``late_plays``, ``listeners``,
``profile_updates``) - and returns a DataFrame. Jobs that store tables put them
under the session's shared work folder (see :mod:`sessionflow.session`).
"""
