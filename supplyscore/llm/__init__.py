"""Operators that prepare text for training language models, each usable on any documents table."""
