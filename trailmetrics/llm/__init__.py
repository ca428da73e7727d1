"""Operators that prepare text for training language models, as Spark jobs over whole corpora."""
