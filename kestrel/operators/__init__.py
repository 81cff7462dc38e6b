"""Relational, keyed, graph and sampling operators built from DataFrame operations."""
