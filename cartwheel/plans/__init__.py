"""Ready-made jobs over a folder of raw tables.

Each public function takes ``(spark, source_dir)``, reads the raw tables it needs from
``source_dir`` with their declared schemas and returns the result as a DataFrame.
Jobs that store tables keep them under a storage root dedicated to that source folder
(see :func:`cartwheel.session.source_root`).
"""
