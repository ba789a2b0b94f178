"""The analyses: each is a function of a `Registry` and its parameters that returns a lazy DataFrame."""
