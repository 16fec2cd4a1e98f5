"""Incrementally maintained results from tables read as streams."""
