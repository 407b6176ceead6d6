"""Operators that turn a raw text corpus into training data, each a distributed Spark job."""
