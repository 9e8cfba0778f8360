"""Operations on text corpora for training language models, as Spark jobs.

Each module holds one operation and, at its end, the job that applies it to a folder of input
tables. Nothing else in the library imports this subpackage.
"""
