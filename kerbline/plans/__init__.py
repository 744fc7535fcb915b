"""Accident summaries and analyses, each a function that takes DataFrames and returns one."""
