"""Readers and writers: snapshot tables on any Hadoop file system, lossless delimited text, JDBC."""
