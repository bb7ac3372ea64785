"""Opinion analytics for labelled tweets, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
the readers and writers. ``graphs`` and ``models`` contain the iterative algorithms, ``streaming``
the streaming jobs, and ``plans`` combines them into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
