"""Readers for the three ways in which data arrives.

* ``datasets``: a path to one dataset of any size.
* ``lines``: large text files held as a table with one row per line.
* The ``*_files`` modules and ``any_format``: many small, unrelated files held as a table with one
  row per file (see ``uploads``). Each file has its own header and types, so all files of a format
  are parsed in one scan, without a shuffle and without a job per file.
"""
