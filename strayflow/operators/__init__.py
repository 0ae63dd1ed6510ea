"""Distributed operators that take DataFrames and return DataFrames or small fitted models. None handle file paths."""
