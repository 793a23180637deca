"""Scalable building blocks shared by the operators."""
