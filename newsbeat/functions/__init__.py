"""Column-level building blocks (text, JSON) shared by all operators."""
