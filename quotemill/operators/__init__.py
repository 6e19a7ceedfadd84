"""Relational operators that Spark lacks, designed to handle severe key skew."""
